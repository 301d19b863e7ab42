"""How jobs move rows: what keeps their tasks and Spark's driver small when tables are large. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from parcelstar.operators import quality
from parcelstar.operators.keys import distinct_key
from parcelstar.operators.periods import valid_at_each
from parcelstar.plans import delays, etl, materialize, sync
from parcelstar.plans import warehouse as wh
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_sources


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_not_broadcast(spark):
    moment = dt.datetime(2024, 5, 1)
    rows = spark.createDataFrame([(1, moment), (2, None)], "id long, at timestamp_ntz")
    versions = spark.createDataFrame([(1, None, moment, "a"), (1, moment, None, "b"), (2, None, None, "c")],
                                     "id long, valid_from timestamp_ntz, valid_to timestamp_ntz, v string")
    found = valid_at_each(rows, versions, "id", "at", {"v": "v"})
    assert "BroadcastHashJoin" not in plan_of(found)
    assert sorted((r["id"], r["v"]) for r in found.collect()) == [(1, "b"), (2, "c")]


def test_distinct_key_drops_copies_and_ranks_the_rest(spark):
    ids = [5, -3, 5, 900, 70_000, 900, 900, None, 1 << 40]
    rows = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, v string")
    found = sorted(map(tuple, distinct_key(rows, "id", "k", bucket_bits=8).collect()))
    assert found == [(n + 1, i, f"v{i}") for n, i in enumerate(sorted({i for i in ids if i is not None}))]


def test_sync_keeps_events_and_services_apart(spark, data_root, tmp_path):
    sync.sync_fact(read_sources(spark, os.path.join(data_root, "sf0.001")), str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert set(store.read("events").columns) == set(sync.COUNTED["state_events"])
    assert store.read("services").count() == store.read("services").select("service_id").distinct().count()


def test_exact_times_come_from_the_stored_fact(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    materialize.warehouse_for(spark, folder)
    monkeypatch.setattr(wh, "fact_state_change", None)
    exact = materialize.exact_time_fact_for(spark, folder)
    assert exact.columns == wh.FACT_COLUMNS
    assert exact.where("time_key is not null and second(state_ts) <> 0").isEmpty()
    assert not exact.where("time_key is not null").isEmpty()


def test_effects_are_not_broadcast(spark, monkeypatch):
    plans, keep = [], delays.stored
    monkeypatch.setattr(delays, "stored", lambda df, name: plans.append(plan_of(df)) or keep(df, name))
    cells = spark.createDataFrame([("x", a, b, 10, 10.0 * (a + b)) for a in range(3) for b in range(3)],
                                  "category string, one long, other long, services long, hours double")
    delays.separate_effects(cells, "one", "other")
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_profile_keeps_few_rows_a_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_A_TASK", 10)
    df = spark.range(95).select("id", (F.col("id") % 7).alias("day")).coalesce(1)
    found = quality.profile_columns({"t": df})
    assert "REPARTITION_BY_NUM" in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [("t", "id", 95, 0, 95), ("t", "day", 95, 0, 7)]


def test_first_load_numbers_narrow_events(spark, data_root, tmp_path, monkeypatch):
    names, keep = [], etl.stored
    monkeypatch.setattr(etl, "stored", lambda df, name: names.append(name) or keep(df, name))
    etl.incremental_fact_load(read_sources(spark, os.path.join(data_root, "sf0.001")), str(tmp_path))
    assert names == ["keyed_services", "new_events"]
