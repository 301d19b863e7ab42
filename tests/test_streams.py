"""Streaming jobs fed in arrival order in several files, stopped and resumed from their saved
progress; the final result must equal the answer over the whole input."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from parcelstar.plans import sqltext
from parcelstar.streaming import jobs as sj
from parcelstar.streaming import streams as st

from .conftest import duck_views, norm_rows

CHUNKS = 4


def _landing(folder: str, table: str) -> tuple[str, list[str]]:
    """Split a table into files in arrival (row) order; a copy of one chunk is re-delivered."""
    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix=f"feed-{table}-")
    files, step = [], -(-data.num_rows // CHUNKS)
    for i in range(CHUNKS):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    again = os.path.join(staging, f"part-{CHUNKS:03d}.parquet")
    pq.write_table(data.slice(0, step // 3), again)  # repeated deliveries, days later
    files.append(again)
    return staging, files


def _deliver(files, landing, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f"{os.path.basename(f)}")
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


CASES = [("stream_fact_state_change", "state_events"),
         ("stream_hourly_state_counts", "state_events"),
         ("stream_services_by_month", "state_events"),
         ("stream_open_services", "state_events"),
         ("stream_incident_alerts", "incidents")]


@pytest.mark.parametrize("name", ["stream_fact_state_change", "stream_hourly_state_counts"])
def test_events_months_behind_the_newest_still_count(spark, data_root, name):
    """The oldest files land last, as in a backfill, one of them twice."""
    folder = os.path.join(data_root, "sf0.001")
    _, files = _landing(folder, "state_events")
    feed = tempfile.mkdtemp(prefix="feed-")
    landing = os.path.join(feed, "state_events.parquet")
    os.makedirs(landing)
    _deliver(files[::-1], landing, len(files))
    result = getattr(sj, name)(spark, folder, work_dir=tempfile.mkdtemp(prefix="stream-work-"),
                               feed_dir=feed, max_files_per_trigger=1)
    expected = duck_views(folder).sql(sqltext.statement(name))
    assert norm_rows(result.collect()) == norm_rows(expected.fetchall())


def _steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_dropped_without_sorting_events_before_they_move(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "event_id long, state_name string")
    rows = st.new_events(batch, None)
    assert norm_rows(rows.collect()) == norm_rows([(1, "a"), (2, "b"), (None, "c")])
    assert "Aggregate" not in _steps(rows)


def test_services_meet_one_row_each_of_a_busy_service(spark):
    events = spark.range(1000).selectExpr("id % 10 div 9 as service_id", "named_struct('state_order', id) as last", "id = 5 as finished")
    rows = st.known_last_states(spark.createDataFrame([(0,), (7,)], "service_id long"))(events, None)
    assert [tuple(r) for r in rows.select("service_id", "last.state_order", "finished").collect()] == [(0, 998, True)]
    steps = _steps(rows)
    assert 0 <= steps.index("Join") < steps.index("Aggregate")


def test_hourly_counts_do_not_group_events_by_service(spark):
    events = spark.range(1000).selectExpr("id as event_id", "if(id < 900, 1, id) as service_id")
    rows = st.new_known_events(spark.range(950).toDF("service_id"))(events, None)
    assert rows.count() == 950
    assert "hashpartitioning(service_id" not in rows._jdf.queryExecution().executedPlan().toString()
