"""Exact quantiles of a large column without collecting it.

``percentile`` and ``percentile_disc`` merge every distinct value into one aggregation buffer.
Here the k-th smallest value is found by **radix selection** over the 63-bit value in three levels
of 21 bits: each level counts the candidate values per next 21-bit prefix (a map-side-combined
aggregate of at most 2**21 rows per quantile, usually far fewer), picks the prefix that holds the target rank, and
narrows the candidates to it. Only the tiny per-level count tables are ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SHIFTS = (42, 21, 0)


def exact_quantiles(values: DataFrame, col: str, quantiles: dict[str, float],
                    group: list[str] | None = None) -> DataFrame:
    """One row per group with a non-NULL value (one row overall without ``group``; a NULL group key
    is a group of its own): the group columns, ``n`` (count of non-NULL values) and, for each named quantile q, the smallest value v with at least ``q * n``
    values ``<= v`` (NULL when ``n`` is 0).

    ``col`` must be a non-negative ``bigint``. ``values`` is scanned once per level, so callers with
    a deep lineage should materialise it first. A group holding most of the rows is still counted
    by many tasks: only its per-prefix counts (at most 2**21 per quantile) meet in one window.
    """
    keys = [*(group or []), "_grp"]
    v = (values.select(*(group or []), F.col(col).cast("long").alias("_v"))
         .where(F.col("_v").isNotNull()).withColumn("_grp", F.lit(0)))
    n = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(str(q)).alias("qv"))
                       for name, q in quantiles.items()])
    # Rank of the answer per group and quantile: ceil(q * n), in exact decimal arithmetic.
    targets = (n.select(*keys, "n", F.explode(wanted).alias("_q"))
               .select(*keys, F.col("_q.q").alias("q"),
                       F.ceil(F.col("_q.qv").cast("decimal(12,6)") * F.col("n"))
                       .cast("long").alias("_rank"))
               .where(F.col("_rank") >= 1)
               .select(*keys, "q", F.lit(None).cast("long").alias("_prefix"), "_rank"))
    prev_shift = None
    for shift in _SHIFTS:
        # Without groups the targets are a handful of rows; with groups their number grows with
        # the groups, so the planner decides whether to broadcast them.
        # Target columns are renamed so the join to the values they came from stays unambiguous.
        side = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "q", "_prefix", "_rank")
        side = side if group else F.broadcast(side)
        cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
        if prev_shift is not None:
            cond.append(F.shiftright("_v", prev_shift) == F.col("_prefix"))
        cand = v.join(side, cond).select(*keys, "_v", "q", "_rank")
        counts = (cand.groupBy(*keys, "q", "_rank", F.shiftright("_v", shift).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_c")))
        w = Window.partitionBy(*keys, "q").orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
        cum = counts.withColumn("_cum", F.sum("_c").over(w))
        targets = (cum.where((F.col("_cum") - F.col("_c") < F.col("_rank"))
                             & (F.col("_rank") <= F.col("_cum")))
                   .select(*keys, "q", F.col("_b").alias("_prefix"),
                           (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank")))
        prev_shift = shift
    answers = (targets.groupBy(*keys).pivot("q", list(quantiles)).agg(F.first("_prefix"))
               .select(*[F.col(k).alias(f"_t_{k}") for k in keys], *quantiles))
    if not group:
        # The overall count exists even over no rows; keep that row.
        n = v.groupBy().agg(F.count(F.lit(1)).alias("n")).withColumn("_grp", F.lit(0))
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    return n.join(answers, cond, "left").select(
        *(group or []), "n", *[F.col(name).cast("long").alias(name) for name in quantiles])
