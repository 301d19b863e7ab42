"""Operators against brute-force computations on small inputs the tests build."""

import math
import random

from pyspark.sql import functions as F

from parcelstar.operators.grids import dense_grid
from parcelstar.operators.history import scd2_merge, upsert_dimension
from parcelstar.operators.keys import sequential_key
from parcelstar.operators.quantiles import exact_quantiles
from parcelstar.operators.selection import best_per_key, most_frequent_per_key
from parcelstar.operators.sequences import previous_in_sequence, running_max_in_sequence


def test_sequential_key_equals_global_rank(spark):
    rng = random.Random(7)
    ids = rng.sample(range(-5000, 10 ** 7), 3000) + [0, -1, 2 ** 40]
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, v string")
    keyed = sequential_key(df, "id", "k", bucket_bits=8).collect()
    expected = {i: n + 1 for n, i in enumerate(sorted(ids))}
    assert len(keyed) == len(ids)
    assert all(r["k"] == expected[r["id"]] for r in keyed)
    assert keyed[0].asDict().keys() == {"k", "id", "v"}


def _brute_previous(rows):
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (r[1], r[2] is not None, r[2] or 0, r[3]))
        for prev, cur in zip([None] + rs[:-1], rs):
            out[cur[3]] = None if prev is None else (prev[2], prev[3])
    return out


def test_previous_in_sequence_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    key = 0
    for g in range(40):
        n = 2000 if g == 0 else rng.randint(1, 6)  # group 0 is hot and spans many buckets
        for _ in range(n):
            key += 1
            ts = None if rng.random() < 0.05 else rng.randint(0, 200_000)
            rows.append((g, rng.randint(1, 5), ts, key))
    df = spark.createDataFrame(rows, "g long, s long, t long, k long")
    bucket = F.coalesce(F.floor(F.col("t") / 3600), F.lit(-1)).cast("long")
    got = previous_in_sequence(df, ["g"], [F.col("s"), bucket],
                               [F.col("t").asc_nulls_first(), F.col("k")],
                               [F.col("t"), F.col("k")], ["t", "k"]).collect()
    expected = _brute_previous(rows)
    assert len(got) == len(rows)
    for r in got:
        exp = expected[r["k"]]
        if exp is None:
            assert not r["has_prev"]
        else:
            assert r["has_prev"] and (r["prev_t"], r["prev_k"]) == exp


def test_running_max_in_sequence(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), rng.randint(0, 50_000), k,
             k if rng.random() < 0.1 else None) for k in range(1, 3000)]
    df = spark.createDataFrame(rows, "g long, t long, k long, m long")
    got = running_max_in_sequence(df, ["g"], [F.floor(F.col("t") / 1000).cast("long")],
                                  [F.col("t"), F.col("k")], F.col("m"), "best").collect()
    exp, best = {}, {}
    for g, t, k, m in sorted(rows):
        if m is not None:
            best[g] = max(best.get(g, m), m)
        exp[k] = best.get(g)
    assert all(r["best"] == exp[r["k"]] for r in got)


def test_exact_quantiles_nearest_rank(spark):
    rng = random.Random(11)
    values = [rng.choice([5, 5, 5, 7, 2 ** 35 + 3, rng.randint(0, 2 ** 42)]) for _ in range(4001)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = exact_quantiles(df, "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}).first()
    s = sorted(values)
    for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}.items():
        assert got[name] == s[math.ceil(q * len(s)) - 1]
    assert got["n"] == len(values)
    empty = exact_quantiles(df.where("v < 0"), "v", {"p50": 0.5}).first()
    assert empty["n"] == 0 and empty["p50"] is None


def test_exact_quantiles_per_group(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        # One group holds a third of the rows; a NULL group key and NULL values are included.
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        v = None if i % 97 == 0 else rng.choice([0, 1, 1, 2 ** 30, rng.randint(0, 2 ** 50)])
        rows.append((g, v))
    rows.append(("single", 42))
    rows.append(("only_null", None))
    df = spark.createDataFrame(rows, "g string, v long")
    qs = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", qs, group=["g"]).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    assert set(got) == {g for g, vals in groups.items() if vals}
    for g, vals in groups.items():
        if not vals:
            continue
        s = sorted(vals)
        assert got[g]["n"] == len(s)
        for name, q in qs.items():
            rank = math.ceil(q * len(s))
            assert got[g][name] == (s[rank - 1] if rank >= 1 else None)


def test_best_and_most_frequent(spark):
    df = spark.createDataFrame([(1, 3), (1, 2), (1, 2), (1, 3), (2, None), (2, 9), (3, None)],
                               "k long, v long")
    got = {r["k"]: (r["v"], r["n"]) for r in most_frequent_per_key(df, "k", "v").collect()}
    assert got == {1: (2, 2), 2: (9, 1)}
    best = {r["k"]: r["v"] for r in best_per_key(df, ["k"], [F.col("v").isNull(), F.col("v")],
                                                ["v"]).collect()}
    assert best == {1: 3, 2: None, 3: None}


def test_dense_grid_matches_null_members(spark):
    members = spark.createDataFrame([("a",), (None,), ("b",)], "m string")
    periods = spark.createDataFrame([(1,), (2,)], "p int")
    values = spark.createDataFrame([("a", 1, 4), (None, 2, 1)], "m string, p int, n long")
    got = sorted(dense_grid(members, periods, values, ["m"], ["p"], "n").collect(),
                 key=lambda r: (r["m"] or "", r["p"]))
    assert [(r["m"], r["p"], r["n"]) for r in got] == [
        (None, 1, 0), (None, 2, 1), ("a", 1, 4), ("a", 2, 0), ("b", 1, 0), ("b", 2, 0)]


def test_upsert_keeps_keys_and_appends(spark):
    stored = spark.createDataFrame([(1, 10, "x"), (2, 30, "y")], "key long, id long, name string")
    current = spark.createDataFrame([(30, "y2"), (10, "x"), (20, "new"), (40, "new2")],
                                    "id long, name string")
    got = {r["id"]: (r["key"], r["name"])
           for r in upsert_dimension(stored, current, "id", "key").collect()}
    assert got == {10: (1, "x"), 30: (2, "y2"), 20: (3, "new"), 40: (4, "new2")}


def test_scd2_merge_versions(spark):
    import datetime as dt
    snap1 = spark.createDataFrame([(1, "a", None), (2, "b", "s")], "id long, name string, s string")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    h1 = scd2_merge(None, snap1, "id", ["name", "s"], "key", t1)
    snap2 = spark.createDataFrame([(1, "a", None), (2, "b2", "s"), (3, "c", None)],
                                  "id long, name string, s string")
    h2 = scd2_merge(h1, snap2, "id", ["name", "s"], "key", t2).collect()
    rows = sorted((r["key"], r["id"], r["name"], r["valid_to"] is None, r["is_current"])
                  for r in h2)
    assert rows == [(1, 1, "a", True, True), (2, 2, "b", False, False),
                    (3, 2, "b2", True, True), (4, 3, "c", True, True)]
    # Closing a member that left the snapshot.
    h3 = scd2_merge(spark.createDataFrame(h2, h1.schema), snap2.where("id <> 1"), "id",
                    ["name", "s"], "key", dt.datetime(2026, 1, 1)).collect()
    assert [r["is_current"] for r in h3 if r["id"] == 1] == [False]


def test_keys_are_numbered_without_gathering_rows(spark):
    df = spark.range(1000).withColumnRenamed("id", "event_id").withColumn("wide", F.lit("x"))
    plan = sequential_key(df, "event_id", "k")._jdf.queryExecution().executedPlan().toString()
    # Only group totals meet in one task, never a row with its other columns.
    gathered = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert gathered and "wide" not in plan[plan.index("SinglePartition"):].split("Range")[0]


def test_theta_estimates_are_exact_for_small_groups(spark):
    from parcelstar.operators.sketches import approx_distinct_by
    rng = random.Random(13)
    rows = [(g, rng.randint(0, 10 ** 9)) for g in range(50) for _ in range(rng.randint(1, 400))]
    rows += rows[:100]  # repeated values count once
    df = spark.createDataFrame(rows, "g long, v long")
    got = {r["g"]: r["estimate"] for r in approx_distinct_by(df, ["g"], "v").collect()}
    exact = {}
    for g, v in rows:
        exact.setdefault(g, set()).add(v)
    assert got == {g: float(len(vs)) for g, vs in exact.items()}
