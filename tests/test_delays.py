"""The delays that clients and couriers add, against a direct solution (all rows are made up)."""

import os
import random

import numpy as np

from parcelstar.plans import delays, jobs


def test_effects_equal_a_direct_solution(spark):
    rng = random.Random(3)
    # One client has a third of the services, and couriers work mostly for clients of their own number.
    seen = []
    for _ in range(600):
        client = 0 if rng.random() < 0.33 else rng.randrange(25)
        courier = client % 8 if rng.random() < 0.7 else rng.randrange(8)
        category = rng.choice(["", "Alta", "Baja"])
        seen.append((category, client, courier, len(category) + client / 5 + 2 * courier + rng.random()))
    cells = {}
    for category, client, courier, hours in seen:
        n, total = cells.get((category, client, courier), (0, 0.0))
        cells[category, client, courier] = n + 1, total + hours
    df = spark.createDataFrame([(*k, *v) for k, v in cells.items()],
                               "category string, client long, courier long, services long, hours double")
    got = delays.separate_effects(df, "client", "courier")
    columns = {"": 0, "Alta": 1, "Baja": 2}
    x = np.zeros((len(seen), 3 + 25 + 8))
    for row, (category, client, courier, _) in zip(x, seen):
        row[[columns[category], 3 + client, 28 + courier]] = 1
    penalty = np.diag([0.0] * 3 + [delays.CAUTION] * 33)
    direct = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([s[3] for s in seen]))
    for side, first in (("client", 3), ("courier", 28)):
        rows = got[side].collect()
        assert len(rows) == {"client": 25, "courier": 8}[side]
        assert all(abs(r["effect"] - direct[first + r[side]]) < 1e-4 for r in rows)
    assert delays.separate_effects(df.limit(0), "client", "courier")["client"].collect() == []


def test_effects_balance(spark, data_root):
    rows = jobs.delay_sources(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({(r["role"], r["id"]) for r in rows}) == len(rows) > 0
    sums = {}
    for r in rows:
        sums.setdefault(r["role"], []).append(r)
    services = {role: sum(r["services"] for r in of) for role, of in sums.items()}
    assert services["client"] == services["courier"]
    usual = sum(r["avg_hours"] * r["services"] for r in sums["client"]) / services["client"]
    assert all(abs(sum(r["adjusted_hours"] - usual for r in of)) < 1e-3 for of in sums.values())
