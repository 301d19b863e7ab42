"""Packing documents into batches of equal padded length.

The histogram of all lengths goes through a dynamic program that picks the ``n_buckets`` upper bounds
with the least padding in total. Within a bucket, batches take as many documents as the token budget
holds at the bucket's length; a document longer than the budget is a batch of its own. Nothing is cut
or dropped.

Lengths up to ``EXACT`` count as they are, longer ones rounded up by less than one part in 256, which
bounds the histogram at some thousand entries for any corpus. Large buckets are dealt out in shards of
about ``SHARD`` documents, each of which leaves at most one batch that isn't full.

Odd input: a null length counts as 0; equal lengths share a bucket; repeated rows are packed each; an
empty table gives an empty result. Extra columns pass through untouched.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = 4096
SHARD = 50_000


def rounded(length: Column) -> Column:
    """Length as the histogram has it, never less than the length."""
    step = F.when(length <= EXACT, F.lit(1)).otherwise(
        F.pow(F.lit(2), F.floor(F.log2(length)) - 8).cast("long"))
    return (F.ceil(length / step) * step).cast("long")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds with the least padding, for ascending ``lengths`` that occur ``counts`` times.

    The best start of a bucket never moves left as its end moves right, so that each round of the
    program halves the range to search (divide and conquer)."""
    n = len(lengths)
    docs = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(float)
    least = np.full(n + 1, np.inf)
    least[0] = 0
    starts = []
    for _ in range(min(n_buckets, n)):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, left, right = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            i = np.arange(left, min(right, end - 1) + 1)
            cost = least[i] + lengths[end - 1] * (docs[end] - docs[i]) - (tokens[end] - tokens[i])
            at = int(cost.argmin())
            now[end], start[end] = cost[at], i[at]
            todo += [(low, end - 1, left, int(i[at])), (end + 1, high, int(i[at]), right)]
        least = now
        starts.append(start)
    end, bounds = n, []
    for start in reversed(starts):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(start[end])
    return bounds[::-1]


def plan(docs: DataFrame, length_col: str, n_buckets: int) -> list[tuple[int, int]]:
    """Upper bound and number of documents of each bucket."""
    rows = docs.groupBy(rounded(F.coalesce(F.col(length_col), F.lit(0))).alias("n")).count().collect()
    if not rows:
        return []
    lengths, counts = (np.array(x) for x in zip(*sorted((r["n"], r["count"]) for r in rows)))
    bounds = best_bounds(lengths, counts, n_buckets)
    return [(b, int(counts[(lengths <= b) & (lengths > a)].sum())) for a, b in zip([-1, *bounds], bounds)]


def pack(docs: DataFrame, length_col: str, id_col: str = "doc_id", n_buckets: int = 16,
         budget: int = 65_536) -> DataFrame:
    """``docs`` with ``bucket_length`` (padded length), ``batch_id`` and ``batch_position``.

    ``docs`` is read twice; hand over a stored table where lengths are costly."""
    buckets = plan(docs, length_col, n_buckets)
    length = F.coalesce(F.col(length_col), F.lit(0))
    bucket, shards, per_batch = F.lit(0).cast("long"), F.lit(1), F.lit(1)
    for bound, n in reversed(buckets):
        bucket = F.when(length <= bound, F.lit(bound).cast("long")).otherwise(bucket)
        shards = F.when(length <= bound, F.lit(-(-n // SHARD) or 1)).otherwise(shards)
        per_batch = F.when(length <= bound, F.lit(max(1, budget // max(bound, 1)))).otherwise(per_batch)
    mixed = F.xxhash64(F.col(id_col))
    ready = docs.withColumns({"bucket_length": bucket, "_shard": F.pmod(mixed, shards), "_per_batch": per_batch})
    order = Window.partitionBy("bucket_length", "_shard").orderBy(mixed, id_col)
    at = F.row_number().over(order) - 1
    return ready.withColumn("_at", at).withColumns({
        "batch_id": F.concat_ws("-", "bucket_length", "_shard", F.floor(F.col("_at") / F.col("_per_batch"))),
        "batch_position": F.col("_at") % F.col("_per_batch")}).drop("_shard", "_per_batch", "_at")
