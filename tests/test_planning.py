"""Process conformance and demand forecasts, on rows made up for the tests and on the small tables."""

import datetime as dt
import os
import random
from functools import cache

from pyspark.sql import functions as F

from parcelstar.plans import conformance, forecast, jobs


def fewest_corrections(rows):
    """(corrections, -swaps, missing, extra) by trying every way to turn the path into the rows."""
    path = range(1, max(rows) + 1)

    @cache
    def best(i, j):
        if i == len(path) and j == len(rows):
            return 0, 0, 0, 0
        ways = []
        if i < len(path):
            ways.append((best(i + 1, j), (1, 0, 1, 0)))
        if j < len(rows):
            ways.append((best(i, j + 1), (1, 0, 0, 1)))
        if i < len(path) and j < len(rows) and path[i] == rows[j]:
            ways.append((best(i + 1, j + 1), (0, 0, 0, 0)))
        if list(path[i:i + 2]) == list(rows[j:j + 2])[::-1] and i + 2 <= len(path):
            ways.append((best(i + 2, j + 2), (1, -1, 0, 0)))
        return min(tuple(map(sum, zip(*way))) for way in ways)

    return best(0, 0)


def test_conformance_matches_an_exhaustive_search(spark):
    rng = random.Random(7)
    paths = [[1, 2, 3, 4, 5], [2, 1, 3], [1, 3, 2, 5, 4], [5], [1, 1], [2, 1, 2], [3, 2, 1]]
    paths += [[rng.randint(1, 5) for _ in range(rng.randint(1, 9))] for _ in range(150)]
    # Hours with so many changes that a table stands for them, among them one with exactly the table's size.
    paths += [[rng.choice([1, 5, 5, 5, 4]) for _ in range(n)] for n in (99, 100, 101, 230)]
    rows, start = [], dt.datetime(2024, 3, 1)
    for service, path in enumerate(paths):
        minutes = 1 if len(path) > 20 else 25
        rows += [(len(rows) + n, service, 10 * state, start + dt.timedelta(minutes=minutes * n) / (3 if minutes == 1 else 1))
                 for n, state in enumerate(path)]
    rows += [(-1, 0, 10, None), (-2, 0, 99, start)]          # no time, no known state
    w = {"fact_state_change": spark.createDataFrame(
            rows, "state_change_key long, service_id long, state_key long, state_ts timestamp_ntz"),
         "dim_state": spark.createDataFrame([(10 * i, i, f"S{i}") for i in (3, 1, 5, 2, 4)],
                                            "state_key long, state_order long, state_name string")}
    got = {r["service_id"]: tuple(r)[1:] for r in conformance.process_conformance(w).collect()}
    assert len(got) == len(paths)
    for service, path in enumerate(paths):
        total, swaps, missing, extra = fewest_corrections(tuple(path))
        assert got[service] == (missing, extra, -swaps, total), path


def test_conformance_without_states(spark):
    w = {"fact_state_change": spark.createDataFrame(
            [(1, 1, 1, dt.datetime(2024, 1, 1))], "state_change_key long, service_id long, state_key long, state_ts timestamp_ntz"),
         "dim_state": spark.createDataFrame([], "state_key long, state_order long, state_name string")}
    assert conformance.process_conformance(w).collect() == []


def test_forecast_of_a_steady_season(spark):
    # Every year doubles, and December has three times the requests of any other month.
    rows = [(s, y, m, size * 2 ** (y - 2023) * (3 if m == 12 else 1)) for s, size in (("a", 100), ("b", 10))
            for y in (2023, 2024, 2025) for m in range(1, 13)]
    monthly = spark.createDataFrame([*rows, ("idle", None, None, 0)], "segment string, year int, month int, requests long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in forecast.demand_forecast(monthly).collect()}
    assert len(found) == 3 * 24
    for (segment, year, month), (requests, last_year, expected) in found.items():
        size = {"a": 100, "b": 10, "idle": 0}[segment] * (3 if month == 12 else 1)
        assert last_year == size * 2 ** (year - 2024) and requests == (size * 4 if year == 2025 else None)
        assert abs(expected - size * 2 ** (year - 2023)) < 1e-6
    # What happened in 2025 doesn't change its forecast.
    without = forecast.demand_forecast(monthly.where("year is null or year < 2025")).where("year = 2025").collect()
    assert all(abs(r["forecast"] - found[tuple(r)[:3]][2]) < 1e-9 for r in without)


def test_forecast_is_nearer_than_last_year(spark, data_root):
    found = jobs.demand_forecast(spark, os.path.join(data_root, "sf0.01")).where("year = 2025")
    off, last, requests = found.agg(F.sum(F.abs(F.col("forecast") - F.col("requests"))),
                                    F.sum(F.abs(F.col("last_year") - F.col("requests"))), F.sum("requests")).first()
    assert requests > 1000 and off < 0.7 * last
