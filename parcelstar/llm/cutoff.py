"""Finding the k-th of very many sorting keys without sorting them.

Every partition reports how many of its keys are still in question and a median of them. The median of
these medians, each weighted by the number of keys that it stands for, splits the keys so that a fixed
part of them drops out whichever side the k-th lies on. Rounds go on until it is found. The driver sees
one row per partition and side in each round, at any number of keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Key = tuple[int, int, int]


def weighted_median(parts: list[tuple[Key, int]]) -> Key:
    """The first key in order that, with those before it, stands for half of all weight."""
    parts = sorted(parts)
    half, seen = sum(n for _, n in parts) / 2, 0
    for key, n in parts:
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def halves(batches: Iterator[pa.RecordBatch], pivot: Key | None) -> Iterator[pa.RecordBatch]:
    """Number and median of the keys before ``pivot`` (side 0) and of those after it (side 1); without a
    pivot all are on side 0. The median is that of the batches' medians, so that memory stays small."""
    sides = [[], []]
    for batch in batches:
        a, b, c = (column.to_numpy() for column in batch.columns)
        before = np.ones(len(a), bool)
        after = ~before
        if pivot:
            before = (a < pivot[0]) | (a == pivot[0]) & ((b < pivot[1]) | (b == pivot[1]) & (c < pivot[2]))
            after = ~before & ((a != pivot[0]) | (b != pivot[1]) | (c != pivot[2]))
        for side, rows in zip(sides, (before, after)):
            if n := int(rows.sum()):
                x, y, z = a[rows], b[rows], c[rows]
                middle = np.lexsort((z, y, x))[(n - 1) // 2]
                side.append(((int(x[middle]), int(y[middle]), int(z[middle])), n))
    found = [(side, sum(n for _, n in parts), *weighted_median(parts)) for side, parts in enumerate(sides) if parts]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["side", "n", "a", "b", "c"])


def kth(keys: DataFrame, k: int) -> Key | None:
    """The ``k``-th smallest (from 1) of the distinct keys in the first three columns, whole numbers without
    nulls; None if there are fewer. ``keys`` is read once in each round, so hand over a stored table; where
    its files are sorted by the first column, later rounds read little of them."""
    first, inside, pivot = keys.columns[0], F.lit(True), None
    while True:
        rows = keys.filter(inside).mapInArrow(
            lambda batches, pivot=pivot: halves(batches, pivot), "side long, n long, a long, b long, c long").collect()
        sides = [[((r["a"], r["b"], r["c"]), r["n"]) for r in rows if r["side"] == side] for side in (0, 1)]
        if pivot is None:
            side = 0
            if not 1 <= k <= sum(n for _, n in sides[0]):
                return None
        else:
            n_before = sum(n for _, n in sides[0])
            if k == n_before + 1:
                return pivot
            side = int(k > n_before)
            k -= side * (n_before + 1)
            value = F.struct(*keys.columns[:3])
            limit = F.struct(*(F.lit(x).cast("long").alias(name) for x, name in zip(pivot, keys.columns)))
            # The plain condition on the first column lets the scan skip what is out of range.
            if side:
                inside &= (F.col(first) >= pivot[0]) & (value > limit)
            else:
                inside &= (F.col(first) <= pivot[0]) & (value < limit)
        pivot = weighted_median(sides[side])
