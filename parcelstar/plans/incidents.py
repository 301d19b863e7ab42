"""Reports over the raw incident records and services, outside the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import MICROS_PER_HOUR, epoch_hour, micros_between
from ..operators.sequences import previous_in_sequence


def incident_counts_by_type(src: Mapping[str, DataFrame]) -> DataFrame:
    """Incidents per type, each incident once; a NULL type forms one row."""
    counts = src["incidents"].groupBy("incident_type_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("service_id").alias("services"))
    names = (src["codes"].where(F.col("catalog") == "incident_type")
             .select(F.col("code").alias("incident_type_id"), F.col("name").alias("incident_name")))
    return (counts.join(F.broadcast(names), "incident_type_id", "left")
            .select("incident_type_id", "incident_name", "incidents", "services"))


def incident_rate_by_courier(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per courier of the services table: services, services with incidents, incidents, rate."""
    per_service = src["incidents"].groupBy("service_id").agg(F.count(F.lit(1)).alias("_n"))
    services = (src["services"].where(F.col("courier_id").isNotNull())
                .select("service_id", "courier_id")
                .join(per_service, "service_id", "left"))
    return (services.groupBy("courier_id")
            .agg(F.count(F.lit(1)).alias("services"),
                 F.count_if(F.col("_n") > 0).alias("services_with_incident"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("incidents"))
            .withColumn("incident_rate", F.col("services_with_incident") / F.col("services")))


RESOLVED, REOPENED = "resuelta", "reabierta"


def incident_durations(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """How long each incident was open until it was resolved, who resolved it, and how often it was opened again.

    Only steps that change something matter: a resolution after an opening and the other way round. The
    open time is then the sum of all resolutions' times minus that of all openings', so that no task needs an
    incident's whole course, however often it is opened again."""
    status = F.lower(F.trim("status"))
    steps = updates.where(F.col("updated_at").isNotNull()).select(
        "incident_id", "update_id", "updated_at", F.col("courier_id").alias("by"),
        F.when(status == RESOLVED, True).when(status == REOPENED, False).alias("closes"))
    first = steps.groupBy("incident_id").agg(F.min("updated_at").alias("_first"))
    opened = incidents.select("incident_id", "incident_type_id", "reported_at").join(first, "incident_id", "left").select(
        "incident_id", "incident_type_id", F.coalesce("reported_at", "_first").alias("opened_at"))
    marks = steps.where("closes is not null").join(opened.select("incident_id", "opened_at"), "incident_id").where(
        "updated_at >= opened_at")
    order = [F.col("updated_at"), F.col("update_id")]
    paired = previous_in_sequence(marks, ["incident_id"], [epoch_hour(F.col("updated_at"))], order, order, ["closes"])
    changes = paired.where(F.col("closes") != F.coalesce("prev_closes", F.lit(False)))
    since = micros_between(F.col("opened_at"), F.col("updated_at")).cast("decimal(38,0)")
    last = F.struct("updated_at", "update_id", "closes", "by")
    course = changes.groupBy("incident_id").agg(
        F.sum(F.when(F.col("closes"), since).otherwise(-since)).alias("_micros"),
        F.count_if(~F.col("closes")).alias("reopenings"), F.max(last).alias("_last"))
    closed = F.col("_last.closes")
    return opened.join(course, "incident_id", "left").select(
        "incident_id", "incident_type_id", "opened_at", F.when(closed, F.col("_last.updated_at")).alias("resolved_at"),
        F.when(closed, F.col("_last.by")).alias("courier_id"),
        F.when(closed, F.col("_micros").cast("double") / float(MICROS_PER_HOUR)).alias("open_hours"),
        F.coalesce("reopenings", F.lit(0)).cast("long").alias("reopenings"))


def courier_incident_handling(durations: DataFrame, updates: DataFrame) -> DataFrame:
    """Per courier: the incidents that they had a part in, and which of these they resolved, which others did, and which are
    still open."""
    parts = updates.where("courier_id is not null").select("incident_id", F.col("courier_id").alias("who")).distinct()
    rows = parts.join(durations.select("incident_id", "resolved_at", "courier_id", "open_hours"), "incident_id")
    resolved = F.col("resolved_at").isNotNull()
    own = resolved & F.col("courier_id").eqNullSafe(F.col("who"))
    return rows.groupBy(F.col("who").alias("courier_id")).agg(
        F.count("*").alias("incidents"), F.count_if(own).alias("resolved_incidents"),
        F.count_if(resolved & ~own).alias("passed_on_incidents"), F.count_if(~resolved).alias("open_incidents"),
        F.avg(F.when(own, F.col("open_hours"))).alias("avg_open_hours"))
