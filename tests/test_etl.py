"""Stored-table jobs: whole-warehouse replacement, partitioned fact, incremental loads."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelstar.plans import etl, reports, staging
from parcelstar.plans import warehouse as wh
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_sources

from .conftest import norm_rows


@pytest.fixture(scope="module")
def src(spark, data_root):
    return read_sources(spark, os.path.join(data_root, "sf0.001"))


def test_build_is_repeatable_and_replaces_whole(spark, src):
    root = tempfile.mkdtemp(prefix="wh-")
    first = dict(etl.build_warehouse(src, root).collect())
    v1 = TableStore(spark, root).current_version()
    fact1 = norm_rows(etl.read_warehouse(spark, root)["fact_state_change"].collect())
    etl.build_warehouse(src, root)
    v2 = TableStore(spark, root).current_version()
    assert v1 != v2
    assert norm_rows(etl.read_warehouse(spark, root)["fact_state_change"].collect()) == fact1
    assert first["dim_date"] == 1096 and first["dim_time"] == 1440 and len(first) == 10

    broken = dict(src)
    broken["companies"] = src["companies"].withColumn(
        "company_id", F.raise_error(F.lit("source failure")).cast("long"))
    with pytest.raises(Exception):
        etl.build_warehouse(broken, root)
    assert TableStore(spark, root).current_version() == v2


def test_fact_by_period_round_trip(spark, src):
    dims = wh.build_dimensions(src)
    fact = wh.fact_state_change(src, dims)
    path = os.path.join(tempfile.mkdtemp(prefix="period-"), "fact")
    load = dt.datetime(2026, 1, 2, 3, 4, 5)
    counts = etl.write_fact_by_period(fact, dims["dim_date"], path, load)
    assert counts.agg(F.sum("row_count")).first()[0] == fact.count()
    assert counts.where(F.col("year").isNull()).count() == 1
    assert norm_rows(etl.read_fact_by_period(spark, path).collect()) == norm_rows(fact.collect())
    # A rerun over one month replaces only that partition.
    jan = fact.join(dims["dim_date"].where("year = 2024 AND month = 1").select("date_key"),
                    "date_key", "left_semi")
    etl.write_fact_by_period(jan, dims["dim_date"], path, dt.datetime(2026, 2, 1))
    stored = spark.read.parquet(path)
    assert stored.select("load_ts").distinct().count() == 2
    assert stored.count() == fact.count()


def test_incremental_runs_equal_the_full_fact(spark, src):
    root = tempfile.mkdtemp(prefix="inc-")
    events, incidents = src["state_events"], src["incidents"]
    cuts = [dt.datetime(2023, 9, 1), dt.datetime(2024, 9, 1), dt.datetime(2025, 6, 1)]
    for i, cut in enumerate(cuts):
        c = F.lit(cut).cast("timestamp_ntz")
        now = dict(src)
        now["state_events"] = events.where(F.col("recorded_at") <= c)
        now["incidents"] = incidents.where(F.col("reported_at") <= c)
        if i == 1:
            # A run that stops midway: it fails before publishing and is started again.
            failing = dict(now)
            failing["services"] = now["services"].withColumn(
                "service_id", F.raise_error(F.lit("stopped")).cast("long"))
            with pytest.raises(Exception):
                etl.incremental_fact_load(failing, root)
        etl.incremental_fact_load(now, root)
    final = etl.incremental_fact_load(src, root)
    expected = wh.fact_state_change(src)
    assert norm_rows(final.collect()) == norm_rows(expected.collect())


def test_run_reports_stores_each_answer(spark, src):
    root, out = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="rep-")
    etl.build_warehouse(src, root)
    counts = dict(etl.run_reports(spark, root, out).collect())
    assert sorted(counts) == sorted(etl.REPORTS)
    w = etl.read_warehouse(spark, root)
    assert counts["services_by_month"] == reports.services_by_month(w).count()
    stored = etl.read_report(spark, out, "top_couriers")
    assert norm_rows(stored.collect()) == norm_rows(reports.top_couriers(w).collect())


def test_incremental_load_catches_up_with_late_services_and_states(spark, src):
    root = tempfile.mkdtemp(prefix="inc-")
    now = dict(src)
    now["services"] = src["services"].where("service_id % 5 <> 0")
    now["codes"] = src["codes"].where("catalog <> 'state' OR code <> 2")
    now["state_events"] = src["state_events"].where(F.col("recorded_at") <= F.lit(dt.datetime(2024, 9, 1)).cast("timestamp_ntz"))
    etl.incremental_fact_load(now, root)
    final = etl.incremental_fact_load(src, root)
    assert norm_rows(final.collect()) == norm_rows(wh.fact_state_change(src).collect())
    again = etl.incremental_fact_load(src, root)
    assert norm_rows(again.collect()) == norm_rows(final.collect())


def test_a_large_month_is_written_by_several_tasks(spark, src):
    dims = wh.build_dimensions(src)
    fact = wh.fact_state_change(src, dims).where("date_key BETWEEN 400 AND 420")
    wide = fact.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(400)))).drop("copy").repartition(6)
    path = os.path.join(tempfile.mkdtemp(prefix="period-"), "fact")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4KB")
    try:
        etl.write_fact_by_period(wide, dims["dim_date"], path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    months = [d for _, _, files in os.walk(path) if (d := [f for f in files if f.endswith(".parquet")])]
    assert max(map(len, months)) > 1


def test_changed_files_are_refused(spark, data_root):
    folder = tempfile.mkdtemp(prefix="drift-")
    companies = spark.read.parquet(os.path.join(data_root, "sf0.001", "companies.parquet"))
    companies.drop("name").write.parquet(f"{folder}/companies.parquet")
    companies.select(F.col("company_id").alias("department_id"), F.lit(1).alias("name")).write.parquet(f"{folder}/departments.parquet")
    for table, fault in (("companies", "name: missing"), ("departments", "name: int, expected string")):
        with pytest.raises(ValueError, match=fault):
            read_sources(spark, folder)[table]


def test_every_event_is_staged_or_quarantined(spark, src):
    folder = tempfile.mkdtemp(prefix="staging-")
    staging.stage_state_events(src, f"{folder}/good", f"{folder}/bad")
    good, bad = (spark.read.parquet(f"{folder}/{x}").select("event_id") for x in ("good", "bad"))
    assert good.intersect(bad).count() == 0 and bad.count() > 0
    assert sorted(r[0] for r in good.union(bad).collect()) == sorted(r[0] for r in src["state_events"].select("event_id").distinct().collect())
