"""How groups of clients use the service, and what incidents cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import MICROS_PER_HOUR, micros_between
from .reports import INITIAL_STATE, MAX_DELIVERY_HOURS, TERMINAL_STATE, Warehouse, delivered_services

NO_SEGMENT = "No asignado"
URGENT = "Alta"
WEEKDAYS, HOURS = range(1, 8), range(24)


def segment_of(industry: Column) -> Column:
    """An industry without differences in case and outer blanks."""
    bare = F.lower(F.trim(industry))
    return F.when(F.coalesce(bare, F.lit("")) == "", NO_SEGMENT).otherwise(bare)


def service_facts(w: Warehouse) -> DataFrame:
    """One row per service and client from one scan of the fact: urgent, with incidents, delivery time if kept, and
    bits for the weekdays and hours of its requests."""
    states = w["dim_state"].select("state_key", "state_name")
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    days, times = w["dim_date"].select("date_key", "day_of_week"), w["dim_time"].select("time_key", "hour")
    rows = w["fact_state_change"].select("service_id", "client_key", "state_key", "urgency_key", "incident_key", "date_key",
                                         "time_key", "state_ts")
    for table, key in ((states, "state_key"), (urgency, "urgency_key"), (days, "date_key"), (times, "time_key")):
        rows = rows.join(F.broadcast(table), key, "left")
    requested = F.col("state_name") == INITIAL_STATE

    def bits(column: str) -> Column:
        bit = F.call_function("shiftleft", F.lit(1), F.col(column))
        return F.coalesce(F.bit_or(F.when(requested, bit)), F.lit(0)).alias(column)

    found = rows.groupBy("service_id", "client_key").agg(
        F.max(F.coalesce(F.col("urgency_category") == URGENT, F.lit(False))).cast("long").alias("urgent"),
        F.max(F.col("incident_key") != 1).cast("long").alias("incident"), bits("day_of_week"), bits("hour"),
        F.min(F.when(F.col("state_name").isNotNull(), F.col("state_ts"))).alias("_start"),
        F.max(F.when(F.col("state_name") == TERMINAL_STATE, F.col("state_ts"))).alias("_end"))
    micros = micros_between(F.col("_start"), F.col("_end"))
    kept = (micros >= 0) & (micros < MAX_DELIVERY_HOURS * MICROS_PER_HOUR)
    return found.withColumn("micros", F.when(kept, micros).cast("decimal(38,0)")).drop("_start", "_end")


def client_segment_behaviour(w: Warehouse) -> DataFrame:
    """Per industry: clients, services, urgency, incidents, delivery hours, and the weekday and hour with most requests.

    Services are added up per client first, so that a segment's distinct clients are a plain count."""
    peaks = {"day_of_week": WEEKDAYS, "hour": HOURS}
    counts = {f"_{column}_{i}": F.call_function("shiftright", F.col(column), F.lit(i)).bitwiseAND(F.lit(1))
              for column, places in peaks.items() for i in places}
    sums = ["services", "urgent_services", "incident_services", "_micros", "_delivered", *counts]
    per_client = service_facts(w).groupBy("client_key").agg(
        F.count("*").alias("services"), F.sum("urgent").alias("urgent_services"), F.sum("incident").alias("incident_services"),
        F.sum("micros").alias("_micros"), F.count("micros").alias("_delivered"), *(F.sum(x).alias(c) for c, x in counts.items()))
    clients = w["dim_client"].select("client_key", segment_of(F.col("industry")).alias("segment"))
    found = clients.join(per_client, "client_key", "left").groupBy("segment").agg(
        F.count("*").alias("clients"), F.count("services").alias("active_clients"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))

    def peak(column: str) -> Column:
        # The most requests, then the lowest number.
        best = F.array_max(F.array(*(F.struct(F.col(f"_{column}_{i}").alias("n"), F.lit(-i).alias("at")) for i in peaks[column])))
        return F.when(best["n"] > 0, -best["at"])

    return found.select(
        "segment", "clients", "active_clients", "services", "urgent_services", "incident_services",
        F.try_divide(F.col("services").cast("double"), F.col("active_clients")).alias("services_per_client"),
        (F.try_divide(F.col("_micros"), F.col("_delivered")).cast("double") / float(MICROS_PER_HOUR)).alias("avg_delivery_hours"),
        peak("day_of_week").alias("peak_weekday"), peak("hour").alias("peak_hour"))


def incident_delay_impact(w: Warehouse, incidents: DataFrame) -> DataFrame:
    """Per incident type: delivered services that had one, their mean hours, and how many hours more these are than those of
    services of the same urgency without any incident. A service counts once in each of its types."""
    urgency = w["dim_urgency"].select("urgency_key", "urgency_category")
    of_service = w["fact_state_change"].groupBy("service_id").agg(F.max("urgency_key").alias("urgency_key"))
    # Services without a category are compared among themselves.
    category = F.struct(F.col("urgency_category")).alias("category")
    kept = delivered_services(w).select("service_id", "hours").join(of_service, "service_id").join(
        F.broadcast(urgency), "urgency_key", "left").select("service_id", "hours", category)
    types = incidents.groupBy("service_id").agg(F.collect_set("incident_type_id").alias("types"))
    kept = kept.join(types, "service_id", "left")
    usual = kept.where("types is null").groupBy("category").agg(F.avg("hours").alias("usual_hours"))
    names = w["dim_incident"].select("incident_type_id", "incident_description")
    return (kept.select("category", "hours", F.explode("types").alias("incident_type_id"))
            .join(F.broadcast(usual), "category", "left").groupBy("incident_type_id").agg(
                F.count("*").alias("services"), F.avg("hours").alias("avg_hours"),
                F.avg(F.col("hours") - F.col("usual_hours")).alias("extra_hours"))
            .join(F.broadcast(names), "incident_type_id", "left")
            .select("incident_type_id", "incident_description", "services", "avg_hours", "extra_hours"))
