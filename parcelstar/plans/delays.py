"""What clients and couriers each add to delivery hours."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import MICROS_PER_HOUR
from ..session import stored
from .reports import Warehouse, delivered_services

#: Effects count as if this many further services without any effect had been seen.
CAUTION = 10
#: Hours that the effects may still be off when the search for them ends.
TOLERANCE = 1e-5


def separate_effects(cells: DataFrame, one: str, other: str, tolerance: float = TOLERANCE) -> dict[str, DataFrame]:
    """The effects of ``one`` and ``other`` on ``hours``, a base per ``category`` taken out, as (id, effect) each.

    ``cells`` has one row per category and pair, with the number of services and their summed hours. The effects minimise
    the squared differences plus ``CAUTION`` times the squared effects. In turn, those of one side and the bases are
    solved exactly while the other side's stay. Moves shrink at a steady rate, so the last two tell how far all later ones
    can lead together; the search ends when that is less than ``tolerance``. Only sums per category, of which there are
    few, reach the driver."""
    categories = [r["category"] for r in cells.select("category").distinct().collect()]
    effects = {side: cells.select(side).distinct().withColumn("effect", F.lit(0.0)) for side in (one, other)}
    last, ahead = np.inf, np.inf if categories else 0
    counts = [f"n{i}" for i in range(len(categories))]
    while ahead > tolerance:
        for side, fixed in ((one, other), (other, one)):
            # Merged, as broadcasts would bring all effects to the driver in every sweep.
            left = cells.join(effects[fixed].hint("merge"), fixed).withColumn("hours", F.col("hours") - F.col("services") * F.col("effect"))

            def per_category(column: str, prefix: str):
                return [F.sum(F.when(F.col("category") == c, F.col(column)).otherwise(0)).alias(f"{prefix}{i}")
                        for i, c in enumerate(categories)]

            sums = stored(left.groupBy(side).agg(F.sum("services").alias("services"), F.sum("hours").alias("hours"),
                                                 *per_category("services", "n"), *per_category("hours", "h")), "delay_sums")
            weight = F.col("services") + CAUTION
            found = sums.agg(*(F.sum(F.col(a) * F.col(b) / weight) for a in counts for b in counts), *map(F.sum, counts),
                             *(F.sum(F.col(f"h{i}") - F.col(n) * F.col("hours") / weight) for i, n in enumerate(counts))).first()
            size = len(counts)
            shared, total, hours = np.split(np.array(found, dtype=float), [size ** 2, size ** 2 + size])
            bases = np.linalg.solve(np.diag(total) - shared.reshape(size, size), hours)
            explained = reduce(add, (F.col(n) * float(base) for n, base in zip(counts, bases)))
            before, effects[side] = effects[side], sums.select(side, ((F.col("hours") - explained) / weight).alias("effect"))
        moved = effects[other].join(before.withColumnRenamed("effect", "before").hint("merge"), other).agg(
            F.max(F.abs(F.col("effect") - F.col("before")))).first()[0]
        # The first move starts from nothing and says little about the rate.
        ahead = moved * moved / (last - moved) if moved < last < np.inf else moved and np.inf
        last = moved
    return effects


def delay_sources(w: Warehouse) -> DataFrame:
    """Per client and per courier: delivered services, their mean hours, and the mean hours expected if urgency and the other side
    were as usual. A slow courier doesn't make a client look slow, nor the reverse."""
    clients = w["dim_client"].select("client_key", F.col("client_id").alias("id"), F.col("client_name").alias("name"))
    couriers = w["dim_courier"].select("courier_key", F.col("courier_id").alias("id"), F.col("courier_name").alias("name"))
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    of_service = w["fact_state_change"].groupBy("service_id").agg(
        *(F.max(key).alias(key) for key in ("client_key", "courier_key", "urgency_key")))
    services = delivered_services(w).select("service_id", "micros").join(of_service, "service_id").join(
        clients, "client_key", "left_semi").join(couriers, "courier_key", "left_semi").join(F.broadcast(urgency), "urgency_key", "left")
    cells = stored(services.groupBy(F.coalesce("urgency_category", F.lit("")).alias("category"), "client_key", "courier_key").agg(
        F.count("*").alias("services"),
        (F.sum(F.col("micros").cast("decimal(38,0)")).cast("double") / float(MICROS_PER_HOUR)).alias("hours")), "delay_cells")
    effects = separate_effects(cells, "client_key", "courier_key")
    usual = cells.agg(F.sum("hours") / F.sum("services")).scalar()

    def report(role: str, key: str, names: DataFrame) -> DataFrame:
        own = cells.groupBy(key).agg(F.sum("services").alias("services"), F.sum("hours").alias("hours"))
        return own.join(effects[key].hint("merge"), key).join(names.hint("merge"), key).select(
            F.lit(role).alias("role"), "id", "name", "services", (F.col("hours") / F.col("services")).alias("avg_hours"),
            (usual + F.col("effect")).alias("adjusted_hours"))

    return report("client", "client_key", clients).unionByName(report("courier", "courier_key", couriers))
