"""Gap-free surrogate keys.

A global ``row_number()`` without a partition moves every row into one task. For tables that grow
with the data the key is built in two levels instead: rows fall into buckets of a fixed width of
their (unique, integral) order column, the small per-bucket counts are turned into offsets with a
running sum, and each bucket numbers its own rows. The result equals the global ranking, is
deterministic for the same input, and no task holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: Rows per key bucket is at most 2**16: ids are unique, so a bucket of width 2**16 holds at most
#: that many rows whatever the id distribution.
DEFAULT_BUCKET_BITS = 16
#: Buckets per offset group: a window over bucket counts never holds more than 2**10 rows, and the
#: one global window holds one row per 2**26 ids.
GROUP_BITS = 10


def _bucket_offsets(counts: DataFrame) -> DataFrame:
    """Rows before each bucket, from the rows ``_n`` per ``_key_bucket``.

    In two levels: the counts (about N / 2**bits rows) are summed per group of 2**GROUP_BITS buckets, only the
    group totals meet in one ordered window, and each group ranks its own buckets."""
    counts = counts.withColumn("_key_group", F.shiftright("_key_bucket", GROUP_BITS))
    totals = counts.groupBy("_key_group").agg(F.sum("_n").alias("_group_n"))
    earlier = Window.orderBy("_key_group").rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = totals.select(
        "_key_group", F.coalesce(F.sum("_group_n").over(earlier), F.lit(0)).alias("_group_offset"))
    before = (Window.partitionBy("_key_group").orderBy("_key_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    return counts.join(group_offsets, "_key_group").select(
        "_key_bucket",
        (F.col("_group_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_offset"))


def distinct_key(df: DataFrame, order_col: str, key_col: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per value of the integral ``order_col`` (rows equal in it are copies), with ``key_col`` = 1..N in
    ascending order in front. Rows without a value are left out.

    ``df`` is read and moved once: a bucket drops its copies and ranks its values in the same sort. The ranked
    rows are stored."""
    within = Window.partitionBy("_key_bucket").orderBy(order_col)
    ranked = df.where(F.col(order_col).isNotNull()).withColumn("_key_bucket", F.shiftright(order_col, bucket_bits)).withColumns({
        "_copy": F.coalesce(F.lag(order_col).over(within) == F.col(order_col), F.lit(False)),
        "_rank": F.dense_rank().over(within)})
    ranked = stored(ranked.where("not _copy").drop("_copy"), "ranked_rows")
    # Stored, so that their size is known and few offsets are sent to the rows, not the rows to them.
    offsets = stored(_bucket_offsets(ranked.groupBy("_key_bucket").agg(F.max("_rank").alias("_n"))), "key_offsets")
    key = (F.col("_offset") + F.col("_rank")).cast("long").alias(key_col)
    return ranked.join(offsets, "_key_bucket").select(key, *df.columns)


def sequential_key(df: DataFrame, order_col: str, key_col: str,
                   bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Prepend ``key_col`` = 1..N in ascending order of the unique integral ``order_col``.

    NULL order values are not allowed (they would have no position); filter them beforehand.
    ``df`` is read for the counts (its order column only) and for the numbering; hand over a stored
    table where its rows are costly to compute.
    """
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    with_bucket = df.withColumn("_key_bucket", bucket)
    counts = with_bucket.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _bucket_offsets(counts)
    within = Window.partitionBy("_key_bucket").orderBy(F.col(order_col))
    keyed = with_bucket.join(offsets, "_key_bucket")
    key = (F.col("_offset") + F.row_number().over(within)).cast("long").alias(key_col)
    return keyed.select(key, *df.columns)


def ordered_key(df: DataFrame, order: list[Column | str], key_col: str) -> DataFrame:
    """Prepend ``key_col`` = 1..N in the given order with one window.

    Only for tables bounded by a fixed catalogue (states, service types, the calendar), where a
    single ordered partition is a few hundred rows at any data size.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("long").alias(key_col), *df.columns)
