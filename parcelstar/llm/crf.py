"""Linear-chain conditional random fields on numpy arrays.

Sequences are rows of a matrix of item numbers, filled up with -1. An item (a word, a block of a page)
has a row of emission scores, one per label: the weights of its hashed features, summed and divided by
the square root of their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Features:
    """Hashed features of ``n`` items: pairs of an item and a hash slot, in any order."""

    n: int
    items: np.ndarray
    slots: np.ndarray

    def __post_init__(self):
        self.share = 1 / np.sqrt(np.maximum(np.bincount(self.items, minlength=self.n), 1))


@dataclass
class Chain:
    """Labels, feature weights (one row per hash slot) and transition scores."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        """Scores of each item for each label."""
        found = [np.bincount(features.items, w[features.slots], features.n) for w in self.weights.T]
        return np.stack(found, 1) * features.share[:, None]


def in_rows(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to put the items of sequences of ``sizes``, laid end to end, in a matrix whose rows hold
    at most ``width`` items of one sequence: positions in the flattened matrix, and the sequence of
    each row."""
    rows = -(-sizes // width)
    first = np.cumsum(rows) - rows
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    return np.repeat(first, sizes) * width + at, np.repeat(np.arange(len(sizes)), rows)


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray, count_moves: bool = True):
    """Marginals of shape (rows, width, labels), and the expected transitions between neighbours, which
    only training needs (zeros without ``count_moves``).
    Filling at the end of a row changes nothing."""
    n, width, k = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    local[~real] = 1.0
    move = np.exp(transitions - transitions.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, width):
        now = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(width - 2, -1, -1):
        after = np.where(real[:, t + 1, None], (back[:, t + 1] * local[:, t + 1]) @ move.T, 1.0)
        back[:, t] = after / after.sum(1, keepdims=True)
    marginals = ahead * back
    marginals /= marginals.sum(2, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(1, width) if count_moves else ():
        pair = ahead[:, t - 1, :, None] * move * (local[:, t] * back[:, t])[:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        expected += pair[real[:, t]].sum(0)
    return marginals, expected


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best label sequence for one sequence of emission scores."""
    best, came = scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + transitions
        came.append(paths.argmax(0))
        best = paths.max(0) + row
    path = [int(best.argmax())]
    for back in reversed(came):
        path.append(int(back[path[-1]]))
    return np.array(path[::-1])


def train(labels: list[str], features: Features, sequences: np.ndarray, truth: np.ndarray, n_slots: int,
          steps: int = 40, rate: float = 0.2, penalty: float = 1e-5) -> Chain:
    """Maximise the likelihood of ``truth`` (label numbers, shaped like ``sequences``) by Adam steps
    over all sequences."""
    k = len(labels)
    model = Chain(labels, np.zeros((n_slots, k)), np.zeros((k, k)))
    real = sequences >= 0
    seen = sequences[real]
    target = np.eye(k)[np.where(real, truth, 0)]
    both = real[:, 1:]
    moves = np.zeros((k, k))
    np.add.at(moves, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.transitions)]
    for step in range(1, steps + 1):
        marginals, expected = forward_backward(model.emissions(features)[sequences], real, model.transitions)
        miss = (target - marginals)[real]
        by_item = [np.bincount(seen, x, features.n) * features.share for x in miss.T]
        slope = np.stack([np.bincount(features.slots, x[features.items], n_slots) for x in by_item], 1)
        for p, g, s in ((model.weights, slope, state[0]), (model.transitions, moves - expected, state[1])):
            g = g / len(seen) - penalty * p
            s[0] = 0.9 * s[0] + 0.1 * g
            s[1] = 0.99 * s[1] + 0.01 * g * g
            p += rate * (s[0] / (1 - 0.9 ** step)) / (np.sqrt(s[1] / (1 - 0.99 ** step)) + 1e-7)
    return model
