"""Selecting rows by rank: top-n per group, most frequent value, latest row per key.

"One best row per key" is written as an aggregate of ``max(struct(order..., payload...))``: it
combines map-side, so a key that holds a large share of the rows is reduced in every task before
the shuffle instead of landing whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n in ``rank_col``.

    Meant for aggregated inputs (one row per group member); Spark limits each window partition
    before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded report cut, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def best_per_key(df: DataFrame, key: list[str], order: list[Column],
                 payload: list[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order`` (compared left to right, NULL
    lowest), with its ``payload`` columns."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(p) for p in payload])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col("_best")[p].alias(p) for p in payload])


def most_frequent_per_key(df: DataFrame, key: str, value: str, count_col: str = "n") -> DataFrame:
    """Per ``key``, the non-NULL ``value`` with most rows, ties to the lowest value.

    Two aggregates: count per (key, value), then the best (count desc, value asc) per key.
    """
    counts = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key, value).agg(F.count(F.lit(1)).alias(count_col)))
    return best_per_key(counts, [key], [F.col(count_col), -F.col(value)], [value, count_col])
