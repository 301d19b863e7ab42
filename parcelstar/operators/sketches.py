"""Approximate distinct counts with mergeable theta sketches.

A theta sketch with ``2**lg_nominal`` entries is exact while a group has fewer distinct values
than that and beyond it estimates with a relative standard error of about
``1 / sqrt(2**lg_nominal)`` (0.4% at the default 16), so small groups never suffer the register
collisions of a HyperLogLog. Partial sketches combine map-side, so a hot group is reduced in every
task, and sketches of several groups can be unioned later without the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_NOMINAL = 16


def distinct_sketch_by(df: DataFrame, keys: list[str], col: str,
                       lg_nominal: int = DEFAULT_LG_NOMINAL, out: str = "sketch") -> DataFrame:
    """One theta sketch of the distinct values of ``col`` per group."""
    return df.groupBy(*keys).agg(F.theta_sketch_agg(col, lg_nominal).alias(out))


def approx_distinct_by(df: DataFrame, keys: list[str], col: str,
                       lg_nominal: int = DEFAULT_LG_NOMINAL, out: str = "estimate") -> DataFrame:
    sk = distinct_sketch_by(df, keys, col, lg_nominal, "_sk")
    return sk.select(*keys, F.theta_sketch_estimate("_sk").cast("double").alias(out))


def union_estimate(sketches: DataFrame, keys: list[str], sketch: str = "sketch",
                   lg_nominal: int = DEFAULT_LG_NOMINAL, out: str = "estimate") -> DataFrame:
    """Estimate the distinct values of the union of the sketches of each group of ``keys``."""
    return (sketches.groupBy(*keys).agg(F.theta_union_agg(sketch, lg_nominal).alias("_u"))
            .select(*keys, F.theta_sketch_estimate("_u").cast("double").alias(out)))
