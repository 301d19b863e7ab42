"""Tokens, languages, quality and page text."""

import base64
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from parcelstar.llm import byte_pairs, host_rules, language, page_layouts, page_text, preference, queries

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def codec():
    return queries.vocabulary()


def test_tokens_equal_those_of_the_public_library(codec):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "a", "É", "1", "½", "!", "中", "\xa0", "\x1c", "🙂", "'ve", "<|endoftext|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + ["a" * 5000, "ab1 " * 500, ""]
    ids, _ = codec.encode(texts)
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert [codec.decode(x).decode() for x in ids] == texts
    assert byte_pairs.Counter(codec)(texts).tolist() == [len(x) for x in ids]


def test_encoding_reports_where_pieces_start(spark, codec):
    docs = spark.createDataFrame([(1, "it's  me"), (2, None)], "ids int, text string")
    got = byte_pairs.encode(docs.withColumnRenamed("ids", "doc_id"), codec, ["doc_id"]).orderBy("doc_id").collect()
    assert got[0]["piece_offsets"] == [0, 2, 4, 5] and got[1]["ids"] == []


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_document_counts_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a ", "b ", "\n", "é#", " ", "\xa0", "a a a a a a a a a "], k=rng.randint(0, 40)))
        assert host_rules.counts(text) == plain_counts(text)


def test_documents_of_failing_hosts_are_rejected(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(200)] + [(i, bad, "poor") for i in range(200, 390)]
    rows += [(i, good, "poor") for i in range(390, 400)] + [(400, good, "fresh"), (401, None, None), (402, good, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in host_rules.judge(docs).collect()}
    assert len(kept) == 403 and kept[1] and not kept[0] and not any(kept[i] for i in range(390, 400)) and kept[400]
    assert host_rules.judge(docs.filter("doc_id < 0")).count() == 0


def test_words_are_labelled_in_mixed_texts(spark):
    rng = random.Random(5)
    lists = {"aa": ["tion", "ing", "the", "er"], "bb": ["que", "eau", "oux", "le"]}
    def text(name, n):
        return " ".join("".join(rng.choices(lists[name], k=2)) for _ in range(n))
    rows = [(i, text(n, 30), n, 0.0) for i, n in enumerate(["aa", "bb"] * 40)]
    rows += [(100, text("aa", 60) + " " + text("bb", 20), None, 0.0), (101, "12 !", "aa", 0.0), (102, None, "bb", 0.0), (103, "x1", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score double")
    model = language.learn(docs.filter("doc_id < 60"))
    got = {r["doc_id"]: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] for i in range(60, 80))
    assert got[100]["lang_pred"] == "aa" and 0.6 < got[100]["score"] < 0.9
    assert got[101]["lang_pred"] == got[102]["lang_pred"] == "und" != got[103]["lang_pred"]


def test_rare_languages_are_learned_beside_many_frequent_ones(spark):
    names = [f"l{i}" for i in range(8)]
    rows = [(n, f"{n[0] * 3}{chr(97 + i) * 4} {chr(97 + i) * 6} {chr(97 + i) * 5}") for i, n in enumerate(names)]
    docs = [(k, text, n) for n, text in rows for k in range(400 if n != "l7" else 4)]
    docs = spark.createDataFrame([(i, text, n) for i, (_, text, n) in enumerate(docs)], "doc_id int, text string, lang string")
    model = language.learn(docs, per_language=20, max_training=40)
    assert model[0].labels == names
    got = language.identify(docs, model, ["doc_id", "lang"])
    assert got.filter("lang_pred <> lang").count() == 0


def test_no_labels_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id int, text string, lang string")
    assert language.identify(docs, language.learn(docs), ["doc_id"]).first()["lang_pred"] == "und"


def test_held_out_quality_and_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scores.filter("predicted = quality").count() >= 0.95 * scores.count() > 0
    found = queries.languages(spark, folder).filter("held_out").join(docs, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.98 * found.count() > 0


def test_without_preferences_everything_is_accepted(spark):
    docs = spark.createDataFrame([(1, "text", 3), (2, None, 4)], "doc_id int, text string, predicted int")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    got = preference.accepted(docs, preference.learn(docs, labels))
    assert got.columns == docs.columns and got.count() == 2


def test_article_text_is_found_on_unseen_layouts():
    model = page_text.learn(page_layouts.labelled_pages(600))
    right = 0
    for html in page_layouts.labelled_pages(100, seed=77):
        truth = [b.text.removeprefix(page_layouts.MARK) for b in page_text.blocks(html) if b.text.startswith(page_layouts.MARK)]
        right += page_text.main_texts([html.replace(page_layouts.MARK, "")], model) == ["\n\n".join(truth)]
    assert right >= 85
    assert page_text.main_texts(["", "<!-- <p>x", "<script>1<2"], model) == ["", "", ""]


def test_blocks_decode_references_and_join_inline_markup():
    html = "<body><main><h1>T &amp; U</h1><p>He<b>ll</b>o,&nbsp; you<br>there<p class='x>y'>Next <!-- no --> one</main>"
    assert [b.text for b in page_text.blocks(html)] == ["T & U", "Hello, you there", "Next one"]
