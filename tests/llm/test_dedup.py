"""Exact and near duplicates against plain versions of the same definitions."""

import random
import re

import pytest

from parcelstar.llm import components, digest_merge, ngram_join

SCHEMA = "doc_id long, text string, digest string, node long, _id int"


def frame(spark, rows):
    """Documents with extra columns that clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_equal_texts(spark, keep, best):
    texts = ["A b", "a B", "a b ", None, "", "É", "é", "x" * 100_000] + ["same"] * 50
    got = {r["doc_id"]: r for r in digest_merge.equal_texts(frame(spark, enumerate(texts)), keep=keep, fan_in=2).collect()}
    norm = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    for i, t in enumerate(norm):
        group = [j for j, other in enumerate(norm) if other == t]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (best(group), len(group), best(group) == i)


def test_without_copies_keeps_columns_and_handles_no_rows(spark):
    docs = frame(spark, [(1, "a"), (2, "A"), (3, None)])
    kept = digest_merge.without_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert digest_merge.without_copies(frame(spark, [(1, "a")]).filter("doc_id > 5")).count() == 0


def test_copies_are_told_by_id_and_text(spark):
    rows = [(1, "a"), (None, "A"), (2, "b"), (2, "b"), (3, "b"), (3, "c"), (None, "d"), (None, "d"), (None, "e")]
    kept = digest_merge.without_copies(frame(spark, rows)).collect()
    assert sorted((r["text"].lower(), r["doc_id"]) for r in kept) == [("a", 1), ("b", 2), ("c", 3), ("d", None), ("e", None)]


def plain_components(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if label[i] > label[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i], changed = label[j], True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label)}


@pytest.mark.parametrize("words,percent,chunk_items", [(3, 90, 10 ** 6), (5, 80, 400)])
def test_near_duplicates_match_all_pairs(spark, words, percent, chunk_items):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [None, "", " \n\t", "A b", "a B"]
    for size in (1, 4, 12, 20, 40, 90, 200, 200):
        base = rng.choices(vocabulary, k=size)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = ngram_join.near_duplicates(frame(spark, rows), words=words, percent=percent, chunk_items=chunk_items).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_components(rows, words, percent)


def test_one_document_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = frame(spark, [(1, text), (2, text + " end"), (3, "something else"), (4, None), (5, None)])
    assert sorted(r["doc_id"] for r in ngram_join.without_near_copies(docs).collect()) == [1, 3, 4, 5]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}
