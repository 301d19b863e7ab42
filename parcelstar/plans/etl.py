"""Refresh jobs that store tables: the full warehouse build, the report run, the partitioned fact
and the incremental fact load.

Writes go to fresh folders and are published only when complete, so a failed run never leaves a
half-replaced warehouse, and every error propagates to the caller.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import sequential_key
from ..operators.lookups import lookup_key
from ..session import stored
from ..sources.store import TableStore, read_text, write_text
from . import reports
from . import warehouse as wh

#: Reports stored by :func:`run_reports`, in the order of the business questions.
REPORTS = {
    "services_by_month": reports.services_by_month,
    "requests_by_weekday": reports.requests_by_weekday,
    "requests_by_hour": reports.requests_by_hour,
    "services_by_client_month": reports.services_by_client_month,
    "client_month_density": reports.client_month_density,
    "top_couriers": reports.top_couriers,
    "top_sites": reports.top_sites,
    "average_delivery_time": reports.average_delivery_time,
    "phase_delays": reports.phase_delays,
    "incident_frequency": reports.incident_frequency,
}


def _counts(spark: SparkSession, rows: list[tuple[str, int]], names: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(rows, f"{names[0]} string, {names[1]} bigint")


def build_warehouse(src: Mapping[str, DataFrame], root: str,
                    exact_time: bool = False) -> DataFrame:
    """Full refresh of the star schema under ``root``; returns (table_name, row_count).

    The nine dimensions are written first; the fact is then resolved against the dimensions as
    stored by this run and written sorted by service and time within its files (for min/max
    pruning). The new version is published only after every table is written.
    """
    spark = src["codes"].sparkSession
    store = TableStore(spark, root)
    version = store.new_version()
    dims = wh.build_dimensions(src)
    # The dimensions are independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        futures = {name: pool.submit(store.write, version, name, df) for name, df in dims.items()}
        counts = [(name, future.result()) for name, future in futures.items()]
    written = {name: spark.read.parquet(store.table_path(name, version)) for name in wh.DIMENSIONS}
    fact = wh.fact_state_change(src, written, exact_time=exact_time, with_on_minute=True)
    counts.append(("fact_state_change",
                   store.write(version, "fact_state_change", fact,
                               sort_within=["service_id", "state_ts"])))
    store.publish(version)
    return _counts(spark, counts, ("table_name", "row_count"))


# Readers of published warehouse versions, per (application, root, version). A published version
# folder is never written again, so its file listing and schemas can be reused by every report.
_READERS: dict[tuple, dict[str, DataFrame]] = {}
_READERS_LOCK = threading.Lock()


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published warehouse under ``root`` as DataFrames."""
    store = TableStore(spark, root)
    version = store.current_version()
    if version is None:
        raise FileNotFoundError(f"no warehouse published under {root}")
    key = (spark.sparkContext.applicationId, root, version)
    with _READERS_LOCK:
        tables = _READERS.get(key)
        if tables is None:
            tables = {name: spark.read.parquet(store.table_path(name, version))
                      for name in [*wh.DIMENSIONS, "fact_state_change"]}
            tables["fact_state_change"] = tables["fact_state_change"].select(*wh.FACT_COLUMNS)
            _READERS[key] = tables
    return dict(tables)


def run_reports(spark: SparkSession, warehouse_root: str, out_root: str) -> DataFrame:
    """Answer the business questions over the stored warehouse and store each answer in its own
    folder ``<out_root>/<report>``, replacing the previous answer; returns (report, row_count)."""
    w = read_warehouse(spark, warehouse_root)
    counts = []
    for name, report in REPORTS.items():
        store = TableStore(spark, os.path.join(out_root, name))
        version = store.new_version()
        counts.append((name, store.write(version, "result", report(w))))
        store.publish(version)
    return _counts(spark, counts, ("report", "row_count"))


def read_report(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return TableStore(spark, os.path.join(out_root, name)).read("result")


def write_fact_by_period(fact: DataFrame, dim_date: DataFrame, path: str,
                         load_ts: dt.datetime | None = None) -> DataFrame:
    """Store the fact partitioned by (year, month) of its date key, stamped with ``load_ts``.

    Rows without a date key go to the partition with NULL year and month. Dynamic partition
    overwrite replaces only the partitions present in this run. Adaptive execution splits a month
    that is larger than a task should write. Returns one row per written partition with its row count.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    periods = F.broadcast(dim_date.select("date_key", "year", "month"))
    rows = (fact.join(periods, "date_key", "left")
            .withColumn("load_ts", F.lit(load_ts).cast("timestamp_ntz")))
    (rows.hint("rebalance", "year", "month").sortWithinPartitions("service_id", "state_ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    written = fact.sparkSession.read.parquet(path).where(
        F.col("load_ts") == F.lit(load_ts).cast("timestamp_ntz"))
    return (written.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "row_count"))


def read_fact_by_period(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*wh.FACT_COLUMNS)


# ---------------------------------------------------------------- incremental fact load

MARK = "_HIGH_EVENT_ID"
EVENT_COLUMNS = ["event_id", "service_id", "state_id", "event_date", "event_time"]
SERVICE_KEYS = ["client_key", "origin_site_key", "destination_geography_key", "courier_key", "urgency_key",
                "incident_key", "destination_address"]


def incremental_fact_load(src: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Bring the stored fact under ``root`` up to date with the sources as they are now.

    * Only events above the stored high-water mark are read and joined. Repeated deliveries of an event
      that is already stored are skipped.
    * Events of services that aren't there yet wait in a table of their own and are tried again on each
      run; when one gets in behind later events, all rows are numbered anew.
    * All keys of stored rows, a service's latest incident included, are resolved against the current
      dimensions.

    Each run writes a complete new version and publishes it together with its high-water mark, so a run
    stopped midway leaves the previous version in force and the next run redoes its work: nothing is
    lost or stored twice. Returns the fact as stored after the run.
    """
    spark = src["codes"].sparkSession
    store = TableStore(spark, root)
    previous, version = store.current_version(), store.new_version()
    dims = wh.build_dimensions(src)
    services = stored(wh.keyed_services(src, dims), "keyed_services")

    arrived = src["state_events"].select(*EVENT_COLUMNS)
    if previous is not None:
        mark = int(read_text(spark, os.path.join(store.version_path(previous), MARK)))
        arrived = arrived.where(F.col("event_id") > mark)
    fresh = arrived.dropDuplicates(["event_id"])
    if previous is not None:
        fresh = fresh.unionByName(store.read("waiting_events"))
    fresh = stored(fresh, "new_events")
    store.write(version, "waiting_events", fresh.join(services, "service_id", "left_anti").select(*EVENT_COLUMNS))

    columns = [*wh.FACT_COLUMNS, "event_id", "state_id"]
    if previous is None:
        # Numbered while they are narrow.
        numbered = wh.numbered_events(fresh, services)
        table = wh.event_keys(numbered.join(services, "service_id"), dims["dim_state"], keep=("state_id", "state_change_key"))
    else:
        rows = stored(wh.event_keys(fresh.join(services, "service_id"), dims["dim_state"], keep=("state_id",)), "new_rows")
        old = store.read("fact_state_change")
        current = old.drop("state_key", *SERVICE_KEYS).join(services.select("service_id", *SERVICE_KEYS), "service_id", "left")
        current = lookup_key(current, dims["dim_state"], "state_id", "state_order", "state_key", broadcast=True)
        last_key, last_id = old.agg(F.max("state_change_key"), F.max("event_id")).first()
        if last_id is None or rows.where(F.col("event_id") < last_id).isEmpty():
            added = sequential_key(rows, "event_id", "state_change_key").withColumn(
                "state_change_key", F.col("state_change_key") + (last_key or 0))
            table = current.select(*columns).unionByName(added.select(*columns))
        else:
            both = current.drop("state_change_key").unionByName(rows)
            table = sequential_key(stored(both, "renumbered"), "event_id", "state_change_key")

    store.write(version, "fact_state_change", table.select(*columns), sort_within=["event_id"])
    high = fresh.agg(F.max("event_id")).first()[0]
    marks = [m for m in (high, mark if previous is not None else None) if m is not None]
    write_text(spark, os.path.join(store.version_path(version), MARK), str(max(marks, default=-(2 ** 63))))
    store.publish(version)
    return store.read("fact_state_change").select(*wh.FACT_COLUMNS)
