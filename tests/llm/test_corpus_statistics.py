"""Resampling, shared lines and source divergence against plain versions of the same definitions."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from parcelstar.llm import cutoff, perfect_hash, repeated_lines, resampling, source_terms

SCHEMA = "doc_id long, text string, lang string, source string, rank int, n long, term string, _text string, a int"


def frame(spark, rows):
    """Documents with extra columns that clash with names used inside the operators."""
    return spark.createDataFrame([(*row, 1, 2, "x", "y", 3) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["a", "B", "c3", "é", "Éa", "x-y", "d,", "(d)", "--", "7", "ab\xa0cd", "Ab", "aB.ab", "e" * 300]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(60)]
    texts = [None, "", "\n", " \n\t", "a", "A \n a\n", "z" * 50_000, "b " * 20_000]
    texts += ["\n".join(rng.choice(["", " ", "\v", "\t"]) + rng.choice(lines) for _ in range(rng.randint(1, 12))) for _ in range(250)]
    texts += texts[20:60]
    return [(i, t, rng.choice([None, "", "en", "de", "fr"]), rng.choice([None, "s1", "s1", "s1", "s2", "é", ""])) for i, t in enumerate(texts)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_resample(rows, target, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    docs, other = {i: features(t) for i, t, *_ in rows}, [features(t)[1] for t in target]
    s, t = Counter(b for _, x in docs.values() for b in x), Counter(b for x in other for b in x)
    n_s, n_t = sum(s.values()), sum(t.values())
    out = {}
    for i, (_, found) in docs.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, (n, _) in docs.items() if n >= 20), key=lambda i: (-out[i][2], i))
    ranks = {i: r for r, i in enumerate(able[:percent * len(able) // 100], 1)}
    return {i: (*x, ranks.get(i)) for i, x in out.items()}


@pytest.mark.parametrize("percent", [5, 60])
def test_resampling_draws_the_highest_scores(spark, rows, percent):
    target = ["a B c3 d", "é é a", None, ""]
    got = resampling.resample(frame(spark, rows), frame(spark, [(0, t, "", "") for t in target]), percent=percent).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain_resample(rows, target, percent)


def test_resampling_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = frame(spark, [(7, text, "", "")] * 30 + [(None, text, "", "")] * 10)
    got = resampling.resample(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [*range(1, 21)] and len(got) == 40
    assert resampling.resample(docs.filter("doc_id < 0"), docs).count() == 0


def test_kth_of_keys_with_many_ties(spark):
    rng = random.Random(2)
    keys = [(rng.choice([-5, 0, 0, 0, 9]), rng.randint(0, 3), i) for i in range(400)]
    df = spark.createDataFrame(keys, "x long, y long, z long").repartition(5)
    assert [cutoff.kth(df, k) for k in (0, 1, 137, 400, 401)] == [None, *(sorted(keys)[k - 1] for k in (1, 137, 400)), None]


def test_perfect_hash_finds_its_keys_and_no_others():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, (40_000, 2), dtype=np.uint64)
    keys[:50, 0] = 7
    keys[50:100, 1] = 7
    index = perfect_hash.CountIndex(keys[:20_000], np.arange(1, 20_001))
    assert sorted(index.places(keys[:20_000])) == [*range(20_000)]
    assert index(keys).tolist() == [*range(1, 20_001)] + [0] * 20_000


def plain_lines(rows, min_docs, min_chars):
    split = {i: (t or "").split("\n") for i, t, *_ in rows}
    key = {line: lower(line.strip(" \t\n\v\f\r")) for lines in split.values() for line in lines}
    docs = Counter(k for lines in split.values() for k in {key[line] for line in lines})
    out = {}
    for i, lines in split.items():
        kept = [x for x in lines if len(key[x]) < min_chars or docs[key[x]] < min_docs]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("min_docs,min_chars,sizes", [(10, 1, {}), (3, 4, {"lines_a_shard": 7, "lines_at_once": 20})])
def test_shared_lines_are_removed(spark, rows, min_docs, min_chars, sizes):
    got = repeated_lines.without_shared_lines(frame(spark, rows), ["doc_id"], min_docs, min_chars, **sizes).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain_lines(rows, min_docs, min_chars)


def test_no_documents_no_lines(spark, rows):
    assert repeated_lines.without_shared_lines(frame(spark, rows).filter("doc_id < 0"), ["doc_id"]).count() == 0


def plain_divergence(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        sources = {s: c for (other, s), c in groups.items() if other == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, s, part, name.decode(), -v, rank) for rank, (v, name) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_divergence_of_sources(spark, rows, monkeypatch):
    assert sorted(map(tuple, source_terms.divergence(frame(spark, rows)).collect())) == plain_divergence(rows, 10, 10)
    monkeypatch.setattr(source_terms, "CELLS_A_GROUP", 9)
    few = [row for row in rows if row[0] < 80] + [(900, "alone", "xx", "s1"), (901, None, "xx", "s2")]
    assert sorted(map(tuple, source_terms.divergence(frame(spark, few), 3, 2).collect())) == plain_divergence(few, 3, 2)
    assert source_terms.divergence(frame(spark, few).filter("doc_id < 0")).count() == 0


def test_terms_of_a_block_are_counted_in_slices():
    block = source_terms.Block()
    text = " ".join(f"w{i:x}-b" for i in range(5000))
    for i in range(300):
        block.add("en", f"s{i % 2}", text)
    names = ["langs", "sources", "sizes", "numbers", "times", "chunks", "n_chunks"]
    table = pa.table([pa.array(x) for x in block.row()], names)
    words = table["chunks"][0].as_py()
    pieces = source_terms.cut(pa.table({"home": [0], "numbers": [source_terms.packed(np.arange(5000))], "n": [5000], "words": [words]}))
    tracemalloc.start()
    try:
        row = source_terms.block_counts(table.drop_columns(["chunks"]), pieces, 1).to_pylist()[0]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    terms = {term for word in words.split(" ") for term in re.findall("[a-z]+", word)}
    assert set(row["terms"].split(" ")) == terms
    # "b" is in each word, so that each of the 150 documents of a source has it 5000 times or more.
    at = row["terms"].split(" ").index("b")
    assert source_terms.unpacked(row["n_docs"], row["n_cells"])[2 * at:2 * at + 2].tolist() == [150, 150]
    assert source_terms.unpacked(row["n"], row["n_cells"])[2 * at] >= 150 * 5000
    assert most < 100 << 20
