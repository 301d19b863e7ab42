"""Data-quality operators: column profiles and rule counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose distinct values one task of a profile keeps in memory.
ROWS_A_TASK = 1_000_000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, NULLs and exact distinct non-NULL values.

    Each table is profiled by one aggregate (Spark expands the distinct counts per column and
    combines them map-side), and the per-table rows are stacked into long form. Rows are first dealt
    out evenly, as a task would otherwise keep the distinct values of a whole file split in memory.
    """
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        n_parts = -(-df.count() // ROWS_A_TASK) or 1
        wide = df.repartition(n_parts, F.xxhash64(*df.columns)).agg(*aggs)
        stack = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(df.columns))
        parts.append(wide.selectExpr(
            f"'{table}' AS table_name", "_rows AS row_count",
            f"stack({len(df.columns)}, {stack}) AS (column_name, null_count, distinct_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("row_count").cast("long"),
                      F.col("null_count").cast("long"), F.col("distinct_count").cast("long"))


def rule_counts(rules: Mapping[str, DataFrame]) -> DataFrame:
    """Stack one-row, one-column count frames into (rule, violations), one row per rule."""
    parts = [df.select(F.lit(rule).alias("rule"), F.col(df.columns[0]).cast("long")
                       .alias("violations")) for rule, df in rules.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct values of ``key`` (repeated natural keys)."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("n"))
