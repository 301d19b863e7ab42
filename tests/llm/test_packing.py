"""Length buckets against an exhaustive search, and batches within their budget."""

from itertools import combinations

import numpy as np

from parcelstar.llm import packing


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))


def test_bounds_leave_the_least_padding():
    rng = np.random.default_rng(1)
    for _ in range(40):
        lengths = np.unique(rng.integers(0, 40, 9))
        counts, k = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))
        best = min(padding(lengths, counts, {*some, lengths[-1]}) for some in combinations(lengths, min(k, len(lengths)) - 1))
        assert padding(lengths, counts, packing.best_bounds(lengths, counts, k)) == best


def test_every_document_is_packed_once_within_the_budget(spark):
    rows = [(i, n) for i, n in enumerate([None, 0, 1, 5, 5, 5, 9000, 70_001] + [100 + i for i in range(300)])]
    got = packing.pack(spark.createDataFrame(rows, "doc_id int, n_tokens int"), "n_tokens", n_buckets=5, budget=1000).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, _ in rows]
    batches = {}
    for r in got:
        assert r["bucket_length"] >= (r["n_tokens"] or 0)
        batches.setdefault(r["batch_id"], []).append(r)
    for batch in batches.values():
        assert len({r["bucket_length"] for r in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0]["bucket_length"] <= 1000
        assert sorted(r["batch_position"] for r in batch) == list(range(len(batch)))


def test_nothing_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id int, n_tokens int"), "n_tokens").count() == 0
