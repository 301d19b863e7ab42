"""Ordered sequences per entity: predecessors, running maxima, lifecycle bounds, snapshots.

A plain ``Window.partitionBy(entity)`` puts all rows of an entity in one task; one standing-route
service or one busy courier can hold a large share of all rows. The operators here split each
entity's sequence into **buckets** -- coarse, ordered slices such as (state rank, hour) -- run the
window inside each bucket, and stitch the buckets together with a per-bucket summary that is
bounded by the number of buckets (a calendar quantity), not by the number of rows. The big side is
shuffled once, on the fine-grained bucket key; only the small summary is shuffled by entity.

Bucket expressions must be non-NULL and ascending in the same direction as the sequence order,
so that every row of a bucket sorts after every row of the previous bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_buckets(df: DataFrame, buckets: list[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_seq_b{i}" for i in range(len(buckets))]
    return df.select("*", *[b.alias(n) for b, n in zip(buckets, names)]), names


def previous_in_sequence(df: DataFrame, group: list[str], buckets: list[Column],
                         order: list[Column], rank: list[Column], carry: list[str],
                         prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` (the value of ``c`` on the row just before, in sequence order) for each
    ``carry`` column, and ``has_prev``.

    ``order`` sorts rows within a bucket; ``rank`` is the same order written as values compared
    left to right with NULL lowest (used to find each bucket's last row). The order must be total.
    """
    x, bnames = _with_buckets(df, buckets)
    part = [*group, *bnames]
    w = Window.partitionBy(*part).orderBy(*order)
    x = x.withColumn("_seq_pos", F.row_number().over(w))
    for c in carry:
        x = x.withColumn(prefix + c, F.lag(c).over(w))
    last = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *[F.col(c) for c in carry])
    summary = x.groupBy(*part).agg(F.max(last).alias("_seq_last"))
    between = Window.partitionBy(*group).orderBy(*bnames)
    carry_in = summary.select(*part, F.lag("_seq_last").over(between).alias("_seq_in"))
    x = x.join(carry_in, part, "left")
    first = F.col("_seq_pos") == 1
    for c in carry:
        x = x.withColumn(prefix + c,
                         F.when(first, F.col("_seq_in")[c]).otherwise(F.col(prefix + c)))
    x = x.withColumn("has_prev", ~first | F.col("_seq_in").isNotNull())
    return x.drop("_seq_pos", "_seq_in", *bnames)


def running_max_in_sequence(df: DataFrame, group: list[str], buckets: list[Column],
                            order: list[Column], value: Column, out: str,
                            with_own: bool = True) -> DataFrame:
    """Add ``out`` = the greatest non-NULL ``value`` over all rows before this one in sequence order,
    and this row too unless ``with_own`` is false (a carry-forward of the latest marker)."""
    x, bnames = _with_buckets(df.withColumn("_seq_v", value), buckets)
    part = [*group, *bnames]
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_own else -1)
    x = x.withColumn("_seq_within", F.max("_seq_v").over(upto))
    summary = x.groupBy(*part).agg(F.max("_seq_v").alias("_seq_bmax"))
    earlier = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(*part, F.max("_seq_bmax").over(earlier).alias("_seq_in"))
    x = x.join(carry_in, part, "left")
    return (x.withColumn(out, F.greatest("_seq_within", "_seq_in"))
            .drop("_seq_v", "_seq_within", "_seq_in", *bnames))


def running_sum_in_sequence(df: DataFrame, group: list[str], buckets: list[Column], order: list[Column],
                            value: str, out: str) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over all rows up to and with this one in sequence order."""
    x, bnames = _with_buckets(df, buckets)
    part = [*group, *bnames]
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_seq_within", F.sum(value).over(upto))
    summary = x.groupBy(*part).agg(F.sum(value).alias("_seq_sum"))
    earlier = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(*part, F.sum("_seq_sum").over(earlier).alias("_seq_in"))
    x = x.join(carry_in, part, "left")
    return (x.withColumn(out, F.col("_seq_within") + F.coalesce("_seq_in", F.lit(0)))
            .drop("_seq_within", "_seq_in", *bnames))


def lifecycle_bounds(df: DataFrame, entity: str, ts: str, is_terminal: Column) -> DataFrame:
    """Per entity: ``start_ts`` (earliest non-NULL time of any row) and ``end_ts`` (latest time of a
    terminal row). One map-side-combined aggregate."""
    return df.groupBy(entity).agg(F.min(ts).alias("start_ts"),
                                  F.max(F.when(is_terminal, F.col(ts))).alias("end_ts"))


def first_time_per_state(df: DataFrame, entity: str, state: str, ts: str,
                         states: list[tuple[object, str]], count_col: str) -> DataFrame:
    """Accumulating snapshot: per entity the earliest ``ts`` of each listed state as its own
    column, plus the number of rows. Written as conditional aggregates, so no pivot shuffle."""
    return df.groupBy(entity).agg(
        *[F.min(F.when(F.col(state) == F.lit(value), F.col(ts))).alias(name)
          for value, name in states],
        F.count(F.lit(1)).alias(count_col))
