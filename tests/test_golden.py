"""A hand-built courier day with answers worked out by hand (all names and rows are made up)."""

import datetime as dt

import pytest

from parcelstar.plans import quality, reports
from parcelstar.plans import warehouse as wh
from parcelstar.sources.schemas import SOURCE_SCHEMAS
from parcelstar.sources.tables import from_frames

TS = dt.datetime


def _frames(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    codes = [(1, "state", 1, "Iniciado"), (2, "state", 2, "Con mensajero asignado"),
             (3, "state", 3, "Terminado completo"), (4, "incident_type", 1, "Daño Vehículo"),
             (5, "incident_type", 2, "Cliente Ausente")]
    events = [(1, 100, 1, dt.date(2024, 1, 31), "22:00:00"), (2, 100, 2, dt.date(2024, 1, 31), "23:00:00"),
              (3, 100, 3, dt.date(2024, 2, 1), "02:00:00"), (4, 101, 1, dt.date(2024, 2, 3), "09:15:30"),
              (5, 102, 1, dt.date(2024, 2, 5), "08:00:00"), (6, 102, 2, dt.date(2024, 2, 5), "08:30:00"),
              (7, 102, 2, dt.date(2024, 2, 5), "09:00:00"), (8, 102, 3, dt.date(2024, 2, 26), "05:00:00")]
    return from_frames({
        "departments": df("departments", []), "cities": df("cities", []),
        "codes": df("codes", codes),
        "companies": df("companies", [(1, "A", None, None, TS(2020, 1, 1), None),
                                      (2, "B", None, None, TS(2020, 1, 1), None),
                                      (3, "C", None, None, TS(2020, 1, 1), None)]),
        "sites": df("sites", [(10, 1, None, "North", "Calle 1"), (11, 2, None, "South", "Calle 2")]),
        "accounts": df("accounts", [(500, "ana", "Ana", "Ruiz", None, True, TS(2020, 1, 1))]),
        "app_users": df("app_users", [(100, 1, 10), (101, 2, 10), (102, 3, 11)]),
        "couriers": df("couriers", [(7, 500, None, dt.date(2020, 1, 1))]),
        "destinations": df("destinations", []),
        "services": df("services", [(100, 1, 100, 7, None, None, None, None, None),
                                    (101, 1, 101, None, None, None, None, None, None),
                                    (102, 2, 102, 7, None, None, None, None, None)]),
        "state_events": df("state_events", [(*e, TS(2024, 3, 1), "web") for e in events]
                           + [(*events[1], TS(2024, 3, 2), "web")]),  # a repeated delivery
        "incidents": df("incidents", [(1, 100, 1, TS(2024, 1, 31, 23, 10), None),
                                      (2, 100, 2, TS(2024, 2, 1, 1, 0), None)]),
    })


@pytest.fixture(scope="module")
def w(spark):
    return wh.build_warehouse_tables(_frames(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact(spark, w):
    fact = {r["state_change_key"]: r for r in w["fact_state_change"].collect()}
    assert sorted(fact) == list(range(1, 9))
    assert (fact[1]["date_key"], fact[1]["time_key"]) == (396, 1321)
    assert (fact[4]["courier_key"], fact[4]["time_key"]) == (-1, 556)
    exact = wh.fact_state_change(_frames(spark), exact_time=True)
    assert [r["time_key"] for r in exact.where("state_change_key = 4").collect()] == [None]


def test_demand_reports(w):
    assert rows(reports.services_by_month(w), "label", "total_services") == [
        ("Enero 2024", 1), ("Febrero 2024", 3)]
    assert rows(reports.requests_by_weekday(w), "day_name", "total_services") == [
        ("Lunes", 1), ("Miércoles", 1), ("Sábado", 1)]
    assert rows(reports.requests_by_hour(w), "hour", "total_services") == [(8, 1), (9, 1), (22, 1)]


def test_client_month_grid(w):
    assert rows(reports.services_by_client_month(w), "client_name", "month", "total_services") == [
        ("A", 1, 1), ("A", 2, 2), ("B", 1, 0), ("B", 2, 1), ("C", 1, 0), ("C", 2, 0)]
    d = reports.client_month_density(w).first()
    assert (d["clients"], d["months"], d["cells"], d["active_cells"], d["density_pct"]) == (
        3, 2, 6, 3, 50.0)
    m = reports.client_month_matrix(w)
    assert m.columns == ["client_name", "Enero 2024", "Febrero 2024"]


def test_couriers_sites_and_times(w):
    assert rows(reports.top_couriers(w), "courier_name", "total_services") == [("Ana Ruiz", 2)]
    assert rows(reports.top_sites(w), "label", "total_services") == [("North (A)", 2),
                                                                      ("South (B)", 1)]
    assert reports.average_delivery_time(w).first()["avg_hours"] == pytest.approx(252.5)
    assert rows(reports.phase_delays(w), "phase", "avg_hours") == [
        ("Con mensajero asignado -> Terminado completo", 3.0),
        ("Iniciado -> Con mensajero asignado", 0.75)]


def test_incident_frequency(w):
    assert rows(reports.incident_frequency(w), "incident_description", "occurrences", "pct") == [
        ("Cliente Ausente", 3, 37.5), ("Sin Novedad", 5, 62.5)]


def test_clients_sites_and_couriers_at_work(w):
    assert tuple(reports.client_coverage(w).first()) == (3, 2, 1)
    assert sorted(map(tuple, reports.top_sites_per_client(w).collect())) == [("A", 1, "North", 2), ("B", 1, "South", 1)]
    assert sorted(map(tuple, reports.busy_couriers_by_hour(w).collect())) == [(hour, 1, 1) for hour in (2, 5, 8, 9, 23)]


def test_snapshot_of_services(w):
    assert sorted(map(tuple, reports.accumulating_snapshot(w).collect())) == [
        (100, TS(2024, 1, 31, 22), TS(2024, 1, 31, 23), TS(2024, 2, 1, 2), None, None, 3),
        (101, TS(2024, 2, 3, 9, 15, 30), None, None, None, None, 1),
        (102, TS(2024, 2, 5, 8), TS(2024, 2, 5, 8, 30), TS(2024, 2, 26, 5), None, None, 4)]


def test_routes(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {"dim_geography": df([(1, "Cali"), (2, "Palmira")], "geography_key long, city string"),
              "dim_site": df([(10, 1), (11, 2), (12, -1)], "site_key long, geography_key long"),
              "fact_state_change": df([(10, 2, 1), (10, 2, 1), (10, 2, 2), (11, 2, 3), (12, 2, 4), (10, None, 5)],
                                      "origin_site_key long, destination_geography_key long, service_id long")}
    assert list(map(tuple, reports.top_routes(tables).collect())) == [("Cali", "Palmira", 2), ("Palmira", "Palmira", 1)]


def test_broken_rules_are_counted(spark, w):
    found = {r["rule"]: r["violations"] for r in quality.check_constraints(_frames(spark), w).collect()}
    assert len(found) == 15 and {rule: n for rule, n in found.items() if n} == {
        "event_repeated_row": 1, "fact_null_destination_geography_key": 8, "fact_unassigned_courier": 1,
        "fact_unknown_urgency": 8, "site_unknown_geography": 2}
