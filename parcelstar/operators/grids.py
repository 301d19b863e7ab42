"""Dense grids, wide matrices and shares.

Grids are kept long (member, period, value): the period side is a calendar quantity and is
broadcast; the member side may grow with the data and is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_grid(members: DataFrame, periods: DataFrame, values: DataFrame, member_cols: list[str],
               period_cols: list[str], value_col: str, fill=0) -> DataFrame:
    """Every member crossed with every period, left-joined to ``values`` and filled with ``fill``.

    Member keys are matched NULL-safely so that a NULL member forms its own row. ``periods`` must
    be bounded (months of a calendar) because it is broadcast to every member partition.
    """
    # The bounded period list travels to every task as one scalar value and is exploded there.
    period_list = periods.select(F.collect_list(F.struct(*periods.columns))).scalar()
    grid = members.select("*", F.explode(period_list).alias("_period")).select(
        *members.columns, *[F.col(f"_period.{c}").alias(c) for c in periods.columns])
    v = values.select(*[F.col(c).alias(f"_v_{c}") for c in member_cols + period_cols],
                      F.col(value_col).alias("_v_value"))
    cond = None
    for c in member_cols:
        part = grid[c].eqNullSafe(v[f"_v_{c}"])
        cond = part if cond is None else cond & part
    for c in period_cols:
        cond = cond & (grid[c] == v[f"_v_{c}"])
    joined = grid.join(v, cond, "left")
    return joined.select(*grid.columns,
                         F.coalesce(F.col("_v_value"), F.lit(fill)).alias(value_col))


def pivot_matrix(long: DataFrame, index: str, column: str, value: str,
                 ordered_columns: list, fill=0) -> DataFrame:
    """Wide matrix: one row per ``index``, one column per value of ``column`` in the given order."""
    return (long.groupBy(index).pivot(column, ordered_columns).agg(F.first(value))
            .na.fill(fill, subset=[str(c) for c in ordered_columns]))


def matrix_density(long: DataFrame, member: str, period_cols: list[str], value: str) -> DataFrame:
    """Members, periods, cells, cells with value above 0 and their percentage, in one row."""
    periods = long.select(*period_cols).distinct().agg(F.count(F.lit(1)))
    active = long.agg(F.count_if(F.col(value) > 0))
    row = (long.agg(F.count_distinct(member).alias("clients"))
           .withColumn("months", periods.scalar()).withColumn("active_cells", active.scalar()))
    cells = F.col("clients") * F.col("months")
    return row.select("clients", "months", cells.alias("cells"), "active_cells",
                      F.when(cells > 0, F.col("active_cells") * 100.0 / cells)
                      .alias("density_pct"))


def share_of_total(df: DataFrame, count_col: str, pct_col: str = "pct") -> DataFrame:
    """Add ``pct`` = 100 * count / sum of counts (the sum is a scalar subquery)."""
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(pct_col, F.col(count_col) * 100.0 / total)
