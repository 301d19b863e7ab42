"""A quality score learned from preferences between documents.

Bradley-Terry model: each document has a strength, a weighted sum of features of its text, and the
better of two documents wins with the logistic probability of the difference of strengths. Weights are
fitted by logistic loss on feature differences of pairs of one preferred and one rejected document,
from at most ``max_labelled`` documents of each label. The quantile of the labelled scores that
separates the two labels best becomes the threshold, and scores are scaled so that it reads 0.7.

Odd input: a null or empty text is scored as a text without words. Without documents of both labels
there are no preferences: every document then scores 0.7 and is accepted. Repeated rows are scored
alike. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts

THRESHOLD = 0.7
UPPER, LOWER, DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)


def features(text: str) -> list[float]:
    """Length, case, punctuation, symbols and repetition of a text, as logarithms of shares."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = of[UPPER].sum(), of[LOWER].sum()
    often = Counter(words).most_common(1)[0][1] if words else 0
    lines = [x for x in text.split("\n") if x.strip()]
    signs = {c: int(of[ord(c)]) for c in "!?.,;:|#*$%&<>{}[]()=/\\_-\"'@+"}
    shares = [
        upper / max(upper + lower, 1), (upper + lower + of[128:].sum()) / size, of[DIGIT].sum() / size,
        signs["!"] / n, signs["|"] / n, sum(signs[c] for c in "#*$%&<>") / n, (signs["."] + signs[","]) / n,
        sum(signs[c] for c in "{}[]()=/\\_@+") / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        often / n, (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    length = np.log1p(size / n)
    return [np.log1p(len(words)), length, length ** 2, *np.log1p(100 * np.array(shares)), *shares]


@dataclass
class Ranking:
    """Strengths of documents: standardised features times weights, and where to cut."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    width: float = 1.0

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        at = (self.strength(x) - self.cut) / self.width + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def fit_pairs(better: np.ndarray, worse: np.ndarray, n_pairs: int = 40_000, penalty: float = 1e-3,
              steps: int = 30) -> Ranking:
    """Fit by Newton steps on pairs drawn from the two groups of feature rows."""
    both = np.vstack([better, worse])
    model = Ranking(both.mean(0), both.std(0) + 1e-6, np.zeros(both.shape[1]))
    if not len(better) or not len(worse):
        return model
    rng = np.random.default_rng(10)
    scaled = [np.clip((x - model.centre) / model.scale, -8, 8) for x in (better, worse)]
    diff = scaled[0][rng.integers(0, len(better), n_pairs)] - scaled[1][rng.integers(0, len(worse), n_pairs)]
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(diff @ model.weights, -30, 30)))
        slope = diff.T @ lost / n_pairs - penalty * model.weights
        curve = (diff * (lost * (1 - lost))[:, None]).T @ diff / n_pairs + penalty * np.eye(diff.shape[1])
        step = np.linalg.solve(curve, slope)
        model.weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    good, bad = model.strength(better), model.strength(worse)
    cuts = np.quantile(np.concatenate([good, bad]), np.linspace(0, 1, 1001))
    wrong = [(good < c).mean() + (bad >= c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(wrong, min(wrong)))
    model.cut = float((cuts[best[0]] + cuts[max(best[0] - 1, 0)]) / 2)
    model.width = float(max(np.std(np.concatenate([good, bad])) / 3, 1e-6))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    max_labelled: int) -> DataFrame:
    """Texts of at most ``max_labelled`` documents of each label, picked by a hash of their id."""
    def some(value):
        return labels.filter(F.col(label_col) == value).select(
            F.col(id_col).alias("_id"), F.lit(value).alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)

    picked = some(0).unionByName(some(1))
    # Bounded: two times max_labelled rows of two numbers.
    return docs.join(F.broadcast(picked), docs[id_col] == picked["_id"]).select("_label", F.col(text_col).alias("_body"))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_labelled: int = 4000) -> Ranking:
    """Learn from labels 1 (preferred) and 0 (rejected)."""
    n = len(features(""))
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, max_labelled)
    rows = map_texts(sample, ["_label"], "_body", "x array<double>",
                     lambda: lambda texts: [[list(map(float, features(t))) for t in texts]]).collect()
    x = {v: np.array(sorted(r["x"] for r in rows if r["_label"] == v)).reshape(-1, n) for v in (0, 1)}
    if not rows:
        return Ranking(np.zeros(n), np.ones(n), np.zeros(n))
    return fit_pairs(x[1], x[0])


def score(docs: DataFrame, model: Ranking, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` of each document with its ``score`` and ``predicted`` label."""
    def work(texts):
        return [model.score(np.array([features(t) for t in texts], float))]

    return map_texts(docs, carry, text_col, "score double", lambda: work).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def accepted(docs: DataFrame, model: Ranking, text_col: str = "text") -> DataFrame:
    """The documents that the model accepts, all columns unchanged."""
    # Columns go by number, so that none has the name of one that is made here.
    names = [f"c{i}" for i in range(len(docs.columns))]
    judged = score(docs.toDF(*names), model, names, names[docs.columns.index(text_col)])
    return judged.filter("predicted = 1").select(*names).toDF(*docs.columns)
