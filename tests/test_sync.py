"""Corrections and deletions in the source reach the stored fact."""

import os

import pytest
from pyspark.sql import functions as F

from parcelstar.plans import sync
from parcelstar.plans import warehouse as wh
from parcelstar.sources.store import TableStore
from parcelstar.sources.tables import read_sources


@pytest.fixture(scope="module")
def src(spark, data_root):
    return dict(read_sources(spark, os.path.join(data_root, "odd")))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_fact_follows_edits_and_deletions(spark, src, tmp_path):
    events, services = src["state_events"], src["services"]
    some = F.col("service_id") % 50 == 3
    before = {**src, "state_events": events.where("event_id % 40 <> 1").unionByName(
                  events.where("event_id % 90 = 0").withColumn("event_id", -F.col("event_id"))),
              "services": services.withColumn("destination_id", F.when(~some, F.col("destination_id"))),
              "companies": src["companies"].where("company_id % 9 <> 0"), "incidents": src["incidents"].where("incident_id % 20 <> 0")}
    assert rows(sync.sync_fact(before, str(tmp_path))) == rows(wh.fact_state_change(before))
    assert rows(sync.sync_fact(src, str(tmp_path))) == rows(wh.fact_state_change(src))

    store = TableStore(spark, str(tmp_path))
    found = {(r["table_name"], r["change"]): r["count"] for r in store.read("changes").collect()}
    ids = events.select("event_id").distinct()
    assert found == {k: n for k, n in {
        ("state_events", "added"): ids.where("event_id % 40 = 1").count(),
        ("state_events", "deleted"): ids.where("event_id % 90 = 0").count(),
        ("services", "edited"): services.where(some & F.col("destination_id").isNotNull()).count(),
        ("companies", "added"): src["companies"].where("company_id % 9 = 0").count(),
        ("incidents", "added"): src["incidents"].where("incident_id % 20 = 0").count()}.items() if n}

    version = store.current_version()
    sync.sync_fact(src, str(tmp_path))
    assert store.current_version() == version  # nothing changed, nothing written
