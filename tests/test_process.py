"""Backlog, paths, segments, incident delays and past attributes, with answers worked out by hand (all rows are made up)."""

import datetime as dt
import random

import pytest

from parcelstar.operators.periods import valid_at_each
from parcelstar.plans import history, incidents, process, regions, segments
from parcelstar.plans import warehouse as wh
from parcelstar.sources.schemas import SOURCE_SCHEMAS
from parcelstar.sources.tables import from_frames

DAY = dt.date
TS = dt.datetime

#: Event id, service, state, date and time. Service 1 finishes and is opened again, 2 stands still, 3 ends within the day at
#: its second try, 4 began before the calendar, 5 has no date.
EVENTS = [
    (1, 1, 1, DAY(2024, 3, 1), "10:00:00"), (2, 1, 2, DAY(2024, 3, 1), "12:00:00"), (3, 1, 3, DAY(2024, 3, 3), "00:00:00"),
    (4, 1, 2, DAY(2024, 3, 5), "08:00:00"),
    (5, 2, 1, DAY(2024, 3, 1), "00:00:00"),
    (6, 3, 1, DAY(2024, 3, 2), "09:00:00"), (7, 3, 1, DAY(2024, 3, 2), "09:00:00"), (8, 3, 3, DAY(2024, 3, 2), "11:00:00"),
    (9, 4, 2, DAY(2022, 12, 30), "23:00:00"), (10, 4, 3, DAY(2023, 1, 2), "01:00:00"),
    (11, 5, 1, None, "10:00:00")]


@pytest.fixture(scope="module")
def src(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])

    def service(i, company, urgency):
        return (i, company, 1, None, None, urgency, None, None, None)

    return from_frames({
        "departments": df("departments", []), "cities": df("cities", []), "destinations": df("destinations", []),
        "sites": df("sites", []), "accounts": df("accounts", []), "app_users": df("app_users", []), "couriers": df("couriers", []),
        "codes": df("codes", [(1, "state", 1, "Iniciado"), (2, "state", 2, "En ruta"), (3, "state", 3, "Terminado completo"),
                              (4, "incident_type", 1, "Choque"), (5, "service_type", 1, "urgente"), (6, "service_type", 2, "Normal")]),
        "companies": df("companies", [(i, f"C{i}", sector, None, TS(2020, 1, 1), None) for i, sector in
                                      enumerate([" Salud", "SALUD ", None, "", "Banca"], 1)]),
        "services": df("services", [service(1, 1, 1), service(2, 2, 2), service(3, 1, 1), service(4, 3, 1), service(5, 1, None)]),
        "state_events": df("state_events", [(*e, TS(2024, 4, 1), "web") for e in EVENTS]),
        "incidents": df("incidents", [(1, 1, 1, None, None), (2, 1, 1, TS(2024, 3, 1), None), (3, 1, 9, None, None),
                                      (4, 3, None, None, None), (5, 2, 1, None, None)])})


@pytest.fixture(scope="module")
def w(src):
    return wh.build_warehouse_tables(src)


def test_backlog(w):
    found = {(r["full_date"], r["state_name"]): (r["services"], r["stuck_services"])
             for r in process.service_backlog_by_day(w).collect()}
    assert len(found) == 2 * 1096
    assert found[DAY(2023, 1, 1), "En ruta"] == (1, 1)     # since 30 December, 49 hours before the first day ends
    assert [found[DAY(2024, 3, d), "Iniciado"] for d in range(1, 6)] == [(1, 0), (1, 0), (1, 1), (1, 1), (1, 1)]
    assert [found[DAY(2024, 3, d), "En ruta"] for d in range(1, 9)] == [
        (1, 0), (1, 0), (0, 0), (0, 0), (1, 0), (1, 0), (1, 1), (1, 1)]
    assert found[DAY(2024, 2, 29), "Iniciado"] == (0, 0) and found[DAY(2025, 12, 31), "En ruta"] == (1, 1)


def test_paths(w):
    assert sorted(map(tuple, process.service_paths(w).collect())) == [
        ("En ruta -> Terminado completo", 1, 25.0, 50.0),
        ("Iniciado", 1, 25.0, 0.0),
        ("Iniciado -> En ruta -> Terminado completo", 1, 25.0, 38.0),
        ("Iniciado -> Iniciado -> Terminado completo", 1, 25.0, 2.0)]


def test_segments(w):
    assert sorted(map(tuple, segments.client_segment_behaviour(w).collect())) == [
        ("No asignado", 2, 1, 1, 1, 0, 1.0, 50.0, None, None),
        ("banca", 1, 0, 0, 0, 0, None, None, None, None),
        # Friday has services 1 and 2; of the hours, 10 has services 1 and 5. The latest incident of service 1 is of an
        # unknown type and doesn't count.
        ("salud", 2, 2, 4, 2, 1, 2.0, 20.0, 5, 10)]


def test_incident_delays(w, src):
    # Only service 4 had no incident; it took 50 hours and was urgent.
    assert sorted(map(tuple, segments.incident_delay_impact(w, src["incidents"]).collect())) == [
        (1, "Choque", 1, 38.0, -12.0), (9, None, 1, 38.0, -12.0)]
    slow = src["incidents"].sparkSession.createDataFrame([(4, 4, 1, None, None)], SOURCE_SCHEMAS["incidents"])
    every = src["incidents"].union(slow)
    assert {r["incident_type_id"]: r["extra_hours"] for r in segments.incident_delay_impact(w, every).collect()} == {1: None, 9: None}


def test_a_new_month_is_added_to_the_regions(spark, tmp_path):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    w = {"dim_date": df([(1, 2024, 1), (2, 2024, 3), (3, 2024, 4)], "date_key long, year int, month int"),
         "dim_geography": df([(1, 11, "Cali", "Valle", "Colombia"), (2, 12, "Palmira", "Valle", "Colombia")],
                             "geography_key long, city_id long, city string, department string, country string"),
         "fact_state_change": df([(1, 1, 1), (2, 1, 1), (2, 2, 2), (2, 2, 2), (1, 3, None), (None, 4, 1)],
                                 "date_key long, service_id long, destination_geography_key long")}
    regions.store_active_services(w, str(tmp_path))
    # Only April is read now: service 1 again, and a new one. The older facts are gone.
    later = w | {"fact_state_change": df([(3, 1, 1), (3, 5, 2)], w["fact_state_change"].schema)}
    active = regions.store_active_services(later, str(tmp_path), months=[(2024, 4)])
    got = {(r["period_level"], r["quarter"], r["month"], r["region_level"], r["city"]): r["total_services"]
           for r in regions.services_by_period_and_region(active, w["dim_geography"]).collect()}
    assert got["year", None, None, "country", None] == got["year", None, None, "department", None] == 3
    assert [got["year", None, None, "city", c] for c in ("Cali", "Palmira")] == [1, 2]
    assert [got["quarter", q, None, "department", None] for q in (1, 2)] == [2, 2]
    assert [got["month", q, m, "country", None] for q, m in ((1, 1), (1, 3), (2, 4))] == [1, 2, 2]


def test_incidents_that_are_opened_again(spark):
    t = [TS(2024, 1, 1, hour) for hour in range(12)]
    had = spark.createDataFrame([(1, 5, t[1]), (2, 5, None), (3, None, None), (4, 6, t[3])],
                                "incident_id long, incident_type_id long, reported_at timestamp_ntz")
    steps = [(1, "Resuelta", t[0], 7),                                        # before it was reported
             (1, "Reabierta", t[2], 7), (1, " RESUELTA", t[3], 7), (1, "resuelta", t[4], 8),   # open already, closed once
             (1, "Reabierta ", t[6], 8), (1, None, t[7], 9), (1, "Resuelta", t[8], None),
             (2, "En gestión", t[5], 7), (2, "Resuelta", t[6], 7), (2, "Resuelta", None, 8),
             (4, "Resuelta", t[4], 7), (4, "Reabierta", t[4], 7), (9, "Resuelta", t[4], 7)]
    updates = spark.createDataFrame([(i, *s) for i, s in enumerate(steps)],
                                    "update_id long, incident_id long, status string, updated_at timestamp_ntz, courier_id long")
    found = incidents.incident_durations(had, updates)
    assert sorted(map(tuple, found.collect())) == [
        (1, 5, t[1], t[8], None, 4.0, 1), (2, 5, t[5], t[6], 7, 1.0, 0), (3, None, None, None, None, None, 0),
        (4, 6, t[3], None, None, None, 1)]
    assert sorted(map(tuple, incidents.courier_incident_handling(found, updates).collect())) == [
        (7, 3, 1, 1, 1, 1.0), (8, 2, 0, 2, 0, None), (9, 1, 0, 1, 0, None)]


def test_lookup_of_versions_on_their_boundaries(spark):
    change = TS(2024, 3, 1, 10)
    versions = spark.createDataFrame([(1, None, change, "a"), (1, change, None, "b"), (2, TS(2023, 1, 1), change, "c")],
                                     "id long, valid_from timestamp_ntz, valid_to timestamp_ntz, value string")
    moments = [change - dt.timedelta(microseconds=1), change, TS(1970, 1, 1), TS(2030, 1, 1), None]
    rows = spark.createDataFrame([(i, t) for i in (1, 2, 3, None) for t in moments], "who long, at timestamp_ntz")
    got = valid_at_each(rows, versions, "id", "at", {"value": "then"}, of="who").collect()
    expected = {1: ["a", "b", "a", "b", "b"], 2: ["c", None, None, None, None], 3: [None] * 5, None: [None] * 5}
    assert len(got) == 20 and {(r["who"], r["at"]): r["then"] for r in got} == {
        (i, t): v for i, values in expected.items() for t, v in zip(moments, values)}


def test_lookup_of_versions_matches_a_plain_search(spark):
    rng = random.Random(4)
    versions = []
    for i in range(30):
        cuts = [None, *sorted(TS(2022, 1, 1) + dt.timedelta(hours=rng.randrange(30_000)) for _ in range(rng.randrange(12))), None]
        versions += [(i, a, b, n) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if rng.random() < 0.8 and (a is None or a != b)]
    rows = [(n, rng.randrange(33), TS(2021, 6, 1) + dt.timedelta(hours=rng.randrange(40_000))) for n in range(2000)]
    got = valid_at_each(spark.createDataFrame(rows, "n long, id long, at timestamp_ntz"), spark.createDataFrame(
        versions, "id long, valid_from timestamp_ntz, valid_to timestamp_ntz, v long"), "id", "at", {"v": "v"}).collect()
    assert {r["n"]: r["v"] for r in got} == {n: next(
        (v for i, a, b, v in versions if i == who and (a is None or a <= at) and (b is None or b > at)), None) for n, who, at in rows}


def test_past_attributes_of_a_change(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    change, period = TS(2024, 3, 1, 10), "valid_from timestamp_ntz, valid_to timestamp_ntz"
    src = {"app_users": df([(1, 10)], "user_id long, site_id long"), "services": df(
        [(1, 5, 7, 1), (2, 6, None, None)], "service_id long, company_id long, courier_id long, user_id long")}
    fact = df([(1, 1, change), (2, 1, TS(2024, 2, 1)), (3, 1, None), (4, 2, change)],
              "state_change_key long, service_id long, state_ts timestamp_ntz")
    clients = df([(5, ("Old", "x"), None, change), (5, ("New", None), change, None)],
                 f"company_id long, v struct<name string, sector string>, {period}")
    sites = df([(1, 10, None, change), (2, 10, change, None)], f"site_key long, site_id long, {period}")
    couriers = df([(4, 7, None, TS(2024, 2, 15))], f"courier_key long, courier_id long, {period}")
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in history.fact_as_of(fact, src, clients, sites, couriers).collect())
    assert got == [(1, "New", None, 2, -1), (2, "Old", "x", 1, 4), (3, "New", None, 2, -1), (4, None, None, None, -1)]
