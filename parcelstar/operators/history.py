"""Changing dimensions: keyed upserts and type-2 history.

Both merge a stored dimension with a current snapshot by natural key in one full outer join
(NULL-safe attribute comparison), keep existing surrogate keys, and number new members after the
stored maximum with the bucketed key operator, so no step gathers the dimension in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import sequential_key


def _max_key(df: DataFrame, key: str) -> Column:
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def _number_new(new: DataFrame, natural_key: str, key: str, stored: DataFrame) -> DataFrame:
    keyed = sequential_key(new.drop(key), natural_key, "_new_key")
    return (keyed.withColumn(key, F.col("_new_key") + _max_key(stored, key))
            .drop("_new_key"))


def upsert_dimension(stored: DataFrame, current: DataFrame, natural_key: str,
                     key: str) -> DataFrame:
    """Members of ``current`` keep their stored key and take their current attributes; members
    not yet stored get keys after the stored maximum, in natural-key order."""
    keys = stored.select(natural_key, key)
    merged = current.join(keys, natural_key, "left")
    old = merged.where(F.col(key).isNotNull())
    new = _number_new(merged.where(F.col(key).isNull()), natural_key, key, stored)
    cols = [key, *current.columns]
    return old.select(*cols).unionByName(new.select(*cols))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def scd2_merge(history: DataFrame | None, snapshot: DataFrame, natural_key: str,
               tracked: list[str], key: str, as_of: dt.datetime) -> DataFrame:
    """Apply a snapshot to a type-2 history.

    History columns: ``key``, ``natural_key``, the tracked attributes, ``valid_from``,
    ``valid_to`` (NULL while current) and ``is_current``. A member whose tracked attributes
    changed gets its current version closed at ``as_of`` and a new version (new key) from
    ``as_of``; a new member gets a first version; a member missing from the snapshot has its
    current version closed; closed versions are kept as they are.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    snap = snapshot.select(natural_key, *tracked)
    if history is None:
        first = snap.withColumn(key, F.lit(None).cast("long"))
        empty = snap.sparkSession.createDataFrame([], f"{key} bigint")
        new = _number_new(first, natural_key, key, empty)
        return new.select(key, natural_key, *tracked, ts.alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                          F.lit(True).alias("is_current"))
    closed = history.where(~F.col("is_current"))
    live = history.where(F.col("is_current"))
    s = snap.select(natural_key, *[F.col(c).alias(f"_s_{c}") for c in tracked],
                    F.lit(True).alias("_in_snapshot"))
    j = live.join(s, natural_key, "full")
    unchanged = None
    for c in tracked:
        cond = _same(F.col(c), F.col(f"_s_{c}"))
        unchanged = cond if unchanged is None else unchanged & cond
    in_live = F.col(key).isNotNull()
    in_snap = F.col("_in_snapshot").isNotNull()
    keep = j.where(in_live & in_snap & unchanged).select(*history.columns)
    ended = (j.where(in_live & (~in_snap | ~unchanged))
             .withColumn("valid_to", ts).withColumn("is_current", F.lit(False))
             .select(*history.columns))
    starts = j.where(in_snap & (~in_live | ~unchanged)).select(
        natural_key, *[F.col(f"_s_{c}").alias(c) for c in tracked],
        F.lit(None).cast("long").alias(key))
    new = _number_new(starts, natural_key, key, history).select(
        key, natural_key, *tracked, ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.unionByName(keep).unionByName(ended).unionByName(new.select(*history.columns))
