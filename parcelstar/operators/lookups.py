"""Dimension lookups: swap a natural key for a surrogate key.

A NULL natural key never matches (plain equi-join semantics). ``on_miss`` gives the value that a
missing or NULL key takes, for example ``-1`` for an unassigned courier. Dimensions bounded by a
fixed catalogue are broadcast; dimensions that grow with the data are left to the planner, which
broadcasts them only when their measured size is under the threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(rows: DataFrame, dim: DataFrame, fk: str, natural_key: str, key: str,
               out: str | None = None, on_miss=None, broadcast: bool = False,
               extra: list[str] | None = None) -> DataFrame:
    """Left-join ``rows`` to ``dim`` on ``rows[fk] == dim[natural_key]`` and add the key as ``out``.

    ``extra`` dimension columns can be carried along. The dimension side is deduplicated by
    nothing: a repeated natural key multiplies rows, which the constraint checks report.
    """
    out = out or key
    right = dim.select(F.col(natural_key).alias("_lk_nat"), F.col(key).alias("_lk_key"),
                       *[F.col(c) for c in (extra or [])])
    if broadcast:
        right = F.broadcast(right)
    joined = rows.join(right, rows[fk] == right["_lk_nat"], "left").drop("_lk_nat")
    value = F.col("_lk_key")
    if on_miss is not None:
        value = F.coalesce(value, F.lit(on_miss))
    return joined.withColumn(out, value.cast("long")).drop("_lk_key")


def add_special_member(dim: DataFrame, member: dict) -> DataFrame:
    """Union a constant row in front of a dimension, by column name."""
    spark = dim.sparkSession
    row = spark.range(1).select([F.lit(member.get(c)).cast(dim.schema[c].dataType).alias(c)
                                 for c in dim.columns])
    return row.unionByName(dim)
