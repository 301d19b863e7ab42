"""Versions of sites, couriers and clients on rows written out by hand."""

import datetime as dt

import pytest

from parcelstar.plans import history, jobs, warehouse
from parcelstar.sources.tables import read_sources

SITE = "site_id long, company_id long, city_id long, name string, address string"


def test_versions_of_sites(spark):
    t = [dt.datetime(2024, m, 1) for m in range(1, 7)]
    now = spark.createDataFrame([(1, 5, 7, "New", "a"), (2, 5, None, "Same", "b")], SITE)
    past = spark.createDataFrame([
        (10, 1, 5, 7, "Old", "a", t[0]), (11, 1, 5, 7, "Old", "a", t[1]),   # one version: nothing changed at t[0]
        (12, 1, 5, 7, "Mid", "a", t[2]), (13, 1, 5, 7, "Ignored", "a", t[2]),  # the lowest change counts
        (14, 2, 5, None, "Same", "b", t[3]),                                   # equal to the present row
        (15, 3, 6, 8, "Gone", "c", t[4]),                                      # no longer among the sites
    ], "change_id long, " + SITE + ", replaced_at timestamp_ntz")
    got = [tuple(r) for r in history.site_versions(now, past).orderBy("site_key").collect()]
    assert got == [
        (1, 1, "Old", "a", 5, 7, None, t[1], False), (2, 1, "Mid", "a", 5, 7, t[1], t[2], False),
        (3, 1, "New", "a", 5, 7, t[2], None, True), (4, 2, "Same", "b", 5, None, None, None, True),
        (5, 3, "Gone", "c", 6, 8, None, t[4], False)]


def test_versions_of_couriers(spark):
    t = [dt.datetime(2024, m, 1) for m in range(1, 9)]
    couriers = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "courier_id long, account_id long")
    accounts = spark.createDataFrame([(10, "Ana", "New"), (30, None, "Sol")], "account_id long, first_name string, last_name string")
    log = spark.createDataFrame([(1, 10, "Ana", "Old", t[3]), (2, 20, "Luz", "Paz", t[5])],
                                "change_id long, account_id long, first_name string, last_name string, replaced_at timestamp_ntz")
    services = spark.createDataFrame([
        (1, 2, None), (1, 1, t[1]),      # one each: the lower id leads from t[1]
        (1, 2, t[2]), (1, 2, t[2]),      # 2 leads again from t[2]
        (1, 1, t[4]), (1, None, t[4]),   # still behind
        (1, 1, t[6]), (2, 9, t[7]),      # a tie again; the second courier is gone by then
        (None, 1, t[0]),
    ], "courier_id long, vehicle_type_id long, requested_at timestamp_ntz")
    names = spark.createDataFrame([(1, "Moto"), (2, "Van")], "vehicle_type_id long, vehicle_name string")
    got = [tuple(r) for r in history.courier_versions(couriers, accounts, log, services, names).orderBy("courier_key").collect()]
    none = warehouse.NO_VEHICLE
    assert got == [
        (1, 1, "Ana Old", "Van", None, t[1], False), (2, 1, "Ana Old", "Moto", t[1], t[2], False),
        (3, 1, "Ana Old", "Van", t[2], t[3], False), (4, 1, "Ana New", "Van", t[3], t[6], False),
        (5, 1, "Ana New", "Moto", t[6], None, True), (6, 2, "Luz Paz", none, None, t[5], False),
        (7, 3, None, none, None, None, True)]


def test_present_versions_are_the_courier_dimension(spark, data_root):
    folder = f"{data_root}/odd"
    now = jobs.courier_history(spark, folder).where("is_current").select("courier_id", "courier_name", "vehicle_type")
    dimension = warehouse.dim_courier(read_sources(spark, folder)).select(*now.columns)
    assert sorted(map(repr, now.collect())) == sorted(map(repr, dimension.collect()))


def test_loads_are_merged_into_the_history(spark, tmp_path):
    t = [dt.datetime(y, 1, 1) for y in (2023, 2024, 2025)]
    now = spark.createDataFrame([(1, "New", "x", t[0]), (2, "Late", None, dt.datetime(2024, 5, 1))],
                                "company_id long, name string, sector string, created_at timestamp_ntz")
    log = spark.createDataFrame([(1, 1, "Old", "x", dt.datetime(2023, 6, 1)), (2, 3, "Gone", "y", dt.datetime(2024, 6, 1))],
                                "change_id long, company_id long, name string, sector string, replaced_at timestamp_ntz")
    for instant in [*t, *t]:  # running any load again changes nothing
        stored = history.apply_snapshot(spark, str(tmp_path), "dim_client", history.clients_at(now, log, instant), instant)
    got = history.merged_history({"dim_client": stored}).select(
        "dimension", "natural_id", "name", "industry", "city_id", "valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[1], r[5])) == [
        ("client", 1, "Old", "x", None, t[0], t[1], False), ("client", 1, "New", "x", None, t[1], None, True),
        ("client", 2, "Late", None, None, t[2], None, True), ("client", 3, "Gone", "y", None, t[0], t[2], False)]
    with pytest.raises(ValueError):
        history.apply_snapshot(spark, str(tmp_path), "dim_client", history.clients_at(now, log, t[0]), dt.datetime(2023, 5, 1))


def test_changes_of_the_data_sets_meet_their_versions(spark, data_root):
    folder = f"{data_root}/odd"
    rows = jobs.fact_state_change_as_of(spark, folder)
    fact = jobs.fact_state_change(spark, folder)
    assert rows.count() == fact.count() == rows.select("state_change_key").distinct().count()
    versions = {r["site_key"]: r for r in jobs.site_history(spark, folder).collect()}
    for r in rows.where("origin_site_key is not null and state_ts is not null").collect():
        v = versions[r["origin_site_key"]]
        assert (v["valid_from"] or r["state_ts"]) <= r["state_ts"] and (v["valid_to"] is None or r["state_ts"] < v["valid_to"])
