"""Streaming jobs over the state-event and incident feeds.

Feeds are read with their declared schemas from a landing folder (or a path pattern), in file
arrival order. Results go to **batch-keyed sinks**: each micro-batch reduces its rows and writes them
to ``<out>/batch_id=<n>`` with overwrite, so a batch retried after a failure replaces its own output
and the sink is exactly-once together with the checkpoint. Readers merge what the batches wrote.

No job keeps state in memory and none has a watermark, so a row counts however late it arrives. A
repeated delivery of an event is an exact copy, arrival time included: a batch leaves out the events
that earlier batches stored under the same arrival dates. Distinct counts and last states need no such
check, because distinct rows and maxima of batches merge into those of the whole feed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_label, month_name
from ..functions.timeparse import combine_date_time, is_valid_time, truncate_to_hour
from ..plans import warehouse as wh
from ..plans.reports import TERMINAL_STATE
from ..sources.schemas import SOURCE_SCHEMAS
from ..sources.store import _fs


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<source_dir>/<name>.parquet``: the landing folder of that name, or the single file
    of that name when the table is one file."""
    path = os.path.join(source_dir, f"{name}.parquet")
    fs, jpath = _fs(spark, path)
    if not (fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()):
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(df: DataFrame, out: str, checkpoint: str,
                        reduce: Callable[[DataFrame, DataFrame | None], DataFrame]) -> None:
    """Process everything available now (resuming from ``checkpoint``) and stop. ``reduce`` makes
    what a batch stores from its rows and from what earlier batches stored (None before the first)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fs, jpath = _fs(spark, out)
        earlier = None
        if batch_id and fs.exists(jpath):
            earlier = spark.read.parquet(out).where(F.col("batch_id") < batch_id).drop("batch_id")
        reduce(batch, earlier).write.mode("overwrite").parquet(
            os.path.join(out, f"batch_id={batch_id}"))

    (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """What all batches stored, in the columns of ``schema``."""
    fs, jpath = _fs(spark, out)
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).drop("batch_id")


def new_events(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Events that neither this batch nor an earlier one has already. Only files with the batch's own
    arrival dates are read again."""
    # Copies are found where they meet. Looking for them before events move would sort each task's events for nothing.
    copy = F.lag(F.lit(True), 1, False).over(Window.partitionBy("event_id").orderBy("event_id"))
    rows = batch.withColumn("_copy", copy).where("not _copy").drop("_copy")
    if earlier is None:
        return rows
    # Bounded by the calendar, and one or two days for a feed that keeps up.
    dates = [r[0] for r in batch.select("arrival_date").distinct().collect()]
    seen = earlier.where(F.col("arrival_date").isin(dates)).select("event_id")
    return rows.join(seen, "event_id", "left_anti")


def new_known_events(services: DataFrame) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    """New events of ``services``. Events aren't grouped by service, as one service may have a good part of them."""
    def reduce(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        return new_events(wh.of_known_services(batch, services).drop("service_id"), earlier)

    return reduce


def distinct_rows(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return batch.distinct()


def last_states(rows: DataFrame) -> DataFrame:
    """Per service the last state and whether any state finished it."""
    return rows.groupBy("service_id").agg(F.max("last").alias("last"),
                                          F.max("finished").alias("finished"))


def known_last_states(services: DataFrame) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    """Last states of ``services``, which meet one row per service instead of all its events."""
    def reduce(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        return last_states(batch).join(services.select("service_id"), "service_id")

    return reduce


# ---------------------------------------------------------------- the streaming jobs

def fact_stream(events: DataFrame, keyed_services: DataFrame, states: DataFrame) -> DataFrame:
    """State events as rows of the fact, resolved against static dimensions."""
    rows = events.select("event_id", "service_id", "state_id", "event_date", "event_time",
                         F.to_date("recorded_at").alias("arrival_date"))
    keyed = wh.event_keys(rows.join(keyed_services, "service_id"), states, keep=("arrival_date",))
    return keyed.select("event_id", "date_key", "time_key", "client_key", "origin_site_key",
                        "destination_geography_key", "courier_key", "state_key", "urgency_key",
                        "service_id", "state_ts", "arrival_date")


def _valid_events(events: DataFrame, codes: DataFrame) -> DataFrame:
    states = (codes.where(F.col("catalog") == "state")
              .select(F.col("code").alias("state_id"), F.col("name").alias("state_name")))
    return (events.where(F.col("event_date").isNotNull() & is_valid_time(F.col("event_time")))
            .join(F.broadcast(states), "state_id")
            .withColumn("state_ts", combine_date_time(F.col("event_date"), F.col("event_time"))))


def hourly_state_counts_stream(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Valid state changes with their hour."""
    return _valid_events(events, codes).select(
        "event_id", "service_id", truncate_to_hour(F.col("state_ts")).alias("hour_start"), "state_name",
        F.to_date("recorded_at").alias("arrival_date"))


def services_by_month_stream(events: DataFrame, services: DataFrame) -> DataFrame:
    """Services with the calendar months of their events."""
    date = F.col("event_date")
    return (events.join(services.select("service_id"), "service_id")
            .where(wh.date_key_of(date).isNotNull())
            .select("service_id", F.year(date).alias("year"), F.month(date).alias("month")))


def open_services_stream(events: DataFrame, states: DataFrame) -> DataFrame:
    """Each state change of a service as a struct that sorts by rank, time (NULL first) and event, and
    whether it finishes the service."""
    st = states.select(F.col("state_order").alias("state_id"), "state_order", "state_name")
    rows = (events.join(F.broadcast(st), "state_id")
            .withColumn("state_ts", combine_date_time(F.col("event_date"), F.col("event_time"))))
    return rows.select(
        "service_id", F.struct("state_order", "state_ts", "event_id", "state_name").alias("last"),
        (F.col("state_name") == TERMINAL_STATE).alias("finished"))


def incident_alerts_stream(incidents: DataFrame, services: DataFrame) -> DataFrame:
    """Incidents with their courier and day."""
    owners = services.where(F.col("courier_id").isNotNull()).select("service_id", "courier_id")
    return (incidents.where(F.col("reported_at").isNotNull()).join(owners, "service_id")
            .select("incident_id", "courier_id", F.to_date("reported_at").alias("alert_date")))


# ---------------------------------------------------------------- results of a run

FACT_SCHEMA = ("event_id bigint, date_key bigint, time_key bigint, client_key bigint, "
               "origin_site_key bigint, destination_geography_key bigint, courier_key bigint, "
               "state_key bigint, urgency_key bigint, service_id bigint, state_ts timestamp_ntz")


def fact_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, FACT_SCHEMA)


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "hour_start timestamp_ntz, state_name string")
    return rows.groupBy("hour_start", "state_name").agg(F.count(F.lit(1)).alias("events"))


def services_by_month_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "service_id bigint, year int, month int").distinct()
    counts = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("total_services"))
    named = counts.withColumn("month_name", month_name(F.col("month")))
    return named.select("year", "month", "month_name",
                        month_label(F.col("month_name"), F.col("year")).alias("label"),
                        "total_services")


def open_services_result(spark: SparkSession, out: str) -> DataFrame:
    latest = last_states(read_batches(
        spark, out, "service_id bigint, last struct<state_order:bigint,state_ts:timestamp_ntz,"
                    "event_id:bigint,state_name:string>, finished boolean"))
    return (latest.where(~F.col("finished"))
            .select("service_id", F.col("last.state_name").alias("state_name"),
                    F.col("last.state_ts").alias("state_ts")))


def incident_alerts_result(spark: SparkSession, out: str, threshold: int = 3) -> DataFrame:
    rows = read_batches(spark, out, "incident_id bigint, courier_id bigint, alert_date date")
    counts = rows.distinct().groupBy("courier_id", "alert_date").agg(
        F.count(F.lit(1)).alias("incidents"))
    return counts.where(F.col("incidents") >= threshold)


def static_tables(src: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the static side of the streaming joins once, so micro-batches read a table instead
    of recomputing its lineage."""
    spark = src["codes"].sparkSession
    dims = wh.build_dimensions(src)
    tables = {"keyed_services": wh.keyed_services(src, dims), "dim_state": dims["dim_state"]}
    out = {}
    for name, df in tables.items():
        path = os.path.join(folder, name)
        df.write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out
