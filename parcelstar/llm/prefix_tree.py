"""Linking similar sets with a prefix tree."""

from __future__ import annotations

import numpy as np


class Node:
    """An edge of the tree: the items ``start`` to ``end`` of the sequence of set ``of``, the sets that
    end here, and what is known of all sets below: least and largest size, most items still to come,
    and one of them if they are all linked already."""

    __slots__ = ("start", "end", "of", "children", "sets", "least", "most", "rest", "same")

    def __init__(self, start: int, end: int, of: int):
        self.start, self.end, self.of = start, end, of
        self.children, self.sets, self.same = [], [], None


class Groups:
    """Disjoint groups of numbers, each known by its least member."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.up[max(i, j)] = min(i, j)


def common_order(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sets as ascending numbers of items, the most frequent item first, without items that only
    one set has; and how many items there are."""
    items, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(items), np.int64)
    rank[order] = np.arange(len(items))
    shared = int((counts > 1).sum())
    ends = np.cumsum([len(s) for s in sets])
    ranked = (np.sort(r) for r in np.split(rank[where], ends[:-1]))
    return [r[:np.searchsorted(r, shared)] for r in ranked], shared


def build(rows: list[np.ndarray], sizes: list[int]) -> Node:
    """The tree of all sequences, runs without a branch in one node."""
    root = Node(0, 0, 0)
    path, last = [root], np.zeros(0, np.int64)
    for i in sorted(range(len(rows)), key=lambda i: rows[i].astype(">u4").tobytes()):
        row = rows[i]
        n = min(len(row), len(last))
        differ = row[:n] != last[:n]
        shared = int(differ.argmax()) if differ.any() else n
        while path[-1].end > shared:
            top = path.pop()
            if top.start < shared:
                middle = Node(top.start, shared, top.of)
                middle.children = [top]
                path[-1].children[-1] = middle
                top.start = shared
                path.append(middle)
        if len(row) > shared:
            leaf = Node(shared, len(row), i)
            path[-1].children.append(leaf)
            path.append(leaf)
        path[-1].sets.append(i)
        last = row
    order = [root]
    for node in order:
        order += node.children
    for node in reversed(order):
        own = [sizes[i] for i in node.sets]
        node.least = min([*own, *(c.least for c in node.children)], default=0)
        node.most = max([*own, *(c.most for c in node.children)], default=0)
        node.rest = max((c.end - c.start + c.rest for c in node.children), default=0)
    return root


def link(sets: list[np.ndarray], percent: int, groups: Groups) -> None:
    """Join the groups of all sets whose intersection is at least ``percent`` of their union.

    Each set walks the tree once and counts the items it shares on the way, so that sets with equal
    beginnings share that work. It leaves a branch when the items still to come can't make up the
    overlap that even the smallest set there needs, or when everything there is in its group already."""
    sizes = [len(s) for s in sets]
    rows, n_items = common_order(sets)
    root = build(rows, sizes)
    has = np.zeros(n_items, bool)
    find = groups.find
    for i, row in enumerate(rows):
        if not len(row):
            continue
        has[row] = True
        size = sizes[i]
        todo = [(root, 0)]
        while todo:
            node, shared = todo.pop()
            if shared < 0:  # all below has been seen
                below = [*node.sets, *(c.same for c in node.children)]
                if None not in below and len({find(j) for j in below}) == 1:
                    node.same = below[0]
                continue
            if node.same is not None and find(node.same) == find(i):
                continue
            if node.most * 100 < size * percent or size * 100 < node.least * percent:
                continue
            if node.end > node.start:
                part = rows[node.of][node.start:node.end]
                shared += int(np.count_nonzero(has[part]))
                left = min(node.rest, len(row) - int(row.searchsorted(part[-1], "right")))
                if (shared + left) * (100 + percent) < percent * (size + node.least):
                    continue
            for j in node.sets:
                if j != i and shared * (100 + percent) >= percent * (size + sizes[j]):
                    groups.join(i, j)
            todo.append((node, -1))
            todo += [(c, shared) for c in node.children]
        has[row] = False
