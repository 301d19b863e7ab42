"""Streaming job functions.

Each job reads its feed as a stream (from ``feed_dir``, by default the source folder itself),
joins it with static tables of ``source_dir``, processes everything available, stops, and returns
the result read from its sink. Called again with the same ``work_dir`` it resumes from the saved
progress: only newly arrived files are processed and nothing is counted twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..sources.tables import read_sources
from . import streams as st


def _paths(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str, str]:
    work = work_dir or new_work_dir(spark, name)
    return work, os.path.join(work, "out"), os.path.join(work, "checkpoint")


def _static(spark: SparkSession, source_dir: str, work: str) -> dict[str, DataFrame]:
    """The static side of the joins, written anew for each run: services created since the last run
    are there, and a run that stopped while writing leaves nothing in the way."""
    folder = os.path.join(work, "static", uuid.uuid4().hex)
    return st.static_tables(read_sources(spark, source_dir), folder)


def stream_fact_state_change(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                             feed_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    work, out, cp = _paths(spark, "stream_fact_state_change", work_dir)
    static = _static(spark, source_dir, work)
    events = st.stream_table(spark, feed_dir or source_dir, "state_events", max_files_per_trigger)
    st.run_until_caught_up(st.fact_stream(events, static["keyed_services"], static["dim_state"]),
                           out, cp, st.new_events)
    return st.fact_result(spark, out)


def stream_hourly_state_counts(spark: SparkSession, source_dir: str,
                               work_dir: str | None = None, feed_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    work, out, cp = _paths(spark, "stream_hourly_state_counts", work_dir)
    src = read_sources(spark, source_dir)
    events = st.stream_table(spark, feed_dir or source_dir, "state_events", max_files_per_trigger)
    st.run_until_caught_up(st.hourly_state_counts_stream(events, src["codes"]), out, cp,
                           st.new_known_events(src["services"]))
    return st.hourly_counts_result(spark, out)


def stream_services_by_month(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                             feed_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    work, out, cp = _paths(spark, "stream_services_by_month", work_dir)
    src = read_sources(spark, source_dir)
    events = st.stream_table(spark, feed_dir or source_dir, "state_events", max_files_per_trigger)
    st.run_until_caught_up(st.services_by_month_stream(events, src["services"]), out, cp,
                           st.distinct_rows)
    return st.services_by_month_result(spark, out)


def stream_open_services(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                         feed_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    work, out, cp = _paths(spark, "stream_open_services", work_dir)
    static = _static(spark, source_dir, work)
    src = read_sources(spark, source_dir)
    events = st.stream_table(spark, feed_dir or source_dir, "state_events", max_files_per_trigger)
    st.run_until_caught_up(st.open_services_stream(events, static["dim_state"]), out, cp,
                           st.known_last_states(src["services"]))
    return st.open_services_result(spark, out)


def stream_incident_alerts(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                           feed_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    work, out, cp = _paths(spark, "stream_incident_alerts", work_dir)
    src = read_sources(spark, source_dir)
    incidents = st.stream_table(spark, feed_dir or source_dir, "incidents", max_files_per_trigger)
    st.run_until_caught_up(st.incident_alerts_stream(incidents, src["services"]), out, cp,
                           st.distinct_rows)
    return st.incident_alerts_result(spark, out)
