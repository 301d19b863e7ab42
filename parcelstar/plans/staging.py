"""Validation of the raw state-event feed and the jobs that read only the staged events.

Every distinct event_id is classified once: it is either kept (typed, with its timestamp and
arrival delay) or quarantined with the first failed check, never both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import combine_date_time, is_valid_time, micros_between
from ..operators.selection import best_per_key
from ..session import stored

# Checks in the order they are applied; the first failing one is the quarantine reason.
CHECKS = ["unknown_service", "missing_date", "invalid_time", "unknown_state"]


def classify_events(src: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct events with ``reason`` (NULL when every check passes) and the typed columns."""
    events = src["state_events"].dropDuplicates(["event_id"])
    services = src["services"].select("service_id", F.lit(True).alias("_known_service"))
    states = (src["codes"].where(F.col("catalog") == "state")
              .select(F.col("code").alias("state_id"), F.lit(True).alias("_known_state")))
    rows = (events.join(services, "service_id", "left")
            .join(F.broadcast(states), "state_id", "left"))
    reason = (F.when(F.col("_known_service").isNull(), F.lit(CHECKS[0]))
              .when(F.col("event_date").isNull(), F.lit(CHECKS[1]))
              .when(~is_valid_time(F.col("event_time")), F.lit(CHECKS[2]))
              .when(F.col("_known_state").isNull(), F.lit(CHECKS[3])))
    return rows.withColumn("reason", reason).drop("_known_service", "_known_state")


def staged_events(classified: DataFrame) -> DataFrame:
    state_ts = combine_date_time(F.col("event_date"), F.col("event_time"))
    kept = classified.where(F.col("reason").isNull()).withColumn("state_ts", state_ts)
    arrival = F.floor(micros_between(F.col("state_ts"), F.col("recorded_at")) / F.lit(1_000_000))
    return kept.select("event_id", "service_id", "state_id", "state_ts", "recorded_at", "channel",
                       arrival.cast("long").alias("arrival_seconds"))


def quarantined_events(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("event_id", "service_id", "event_time", "reason"))


def stage_state_events(src: Mapping[str, DataFrame], staged_path: str | None = None,
                       quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The cleaned and the quarantined events; written to the given folders when provided."""
    classified = classify_events(src)
    if staged_path:
        classified = stored(classified, "classified_events")
    staged, quarantined = staged_events(classified), quarantined_events(classified)
    if staged_path:
        quarantined.write.mode("overwrite").parquet(quarantine_path)
        staged.write.mode("overwrite").parquet(staged_path)
        spark = classified.sparkSession
        staged = spark.read.parquet(staged_path)
        quarantined = spark.read.parquet(quarantine_path)
    return staged, quarantined


def late_arrivals_by_day(staged: DataFrame, late_seconds: int = 3600) -> DataFrame:
    return (staged.groupBy(F.to_date("state_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("arrival_seconds") > late_seconds).alias("late_events"),
                 F.max("arrival_seconds").alias("max_arrival_seconds")))


def service_status_as_of(staged: DataFrame, codes: DataFrame,
                         as_of: dt.datetime = dt.datetime(2025, 6, 30, 23, 59, 59, 999999)
                         ) -> DataFrame:
    """Each service's state as known at ``as_of``: only changes that happened and had arrived by
    then; the latest by time, then state, then event id."""
    limit = F.lit(as_of).cast("timestamp_ntz")
    known = staged.where((F.col("state_ts") <= limit) & (F.col("recorded_at") <= limit))
    best = best_per_key(known, ["service_id"],
                        [F.col("state_ts"), F.col("state_id"), F.col("event_id")],
                        ["state_id", "state_ts"])
    names = (codes.where(F.col("catalog") == "state")
             .select(F.col("code").alias("state_id"), F.col("name").alias("state_name")))
    return (best.join(F.broadcast(names), "state_id", "left")
            .select("service_id", "state_id", "state_name", "state_ts"))
