"""Corpus jobs over whole tables: each takes the session and the folder of the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_pairs, digest_merge, host_rules, language, ngram_join, packing, page_text, personal_data,
               preference, repeated_lines, resampling, secrets, source_terms, spans)
from .tables import read_table, stored


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return digest_merge.equal_texts(read_table(spark, folder, "documents"), keep="largest")


def _span_report(found: DataFrame, column: str, base: list[str]) -> DataFrame:
    """Counts and a digest of the base kinds, and all spans, per document."""
    def of(*kinds):
        return F.filter(column, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans.written(of(*base)), 256).alias("base_sha256"),
                        spans.written(F.col(column)).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(personal_data.with_spans(docs), "pii", ["email", "ip", "card", "phone"])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(secrets.with_spans(docs), "secrets", ["assign", "access", "hex"])


def held_out(id_col: str = "doc_id"):
    """Documents kept out of all training: a fixed quarter by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict of each document, its source's record included."""
    return host_rules.judge(read_table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> preference.Ranking:
    """The preference model for the labels beside the documents, without the held-out quarter."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return preference.learn(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = preference.score(docs, quality_model(spark, folder, docs), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.filter(~held_out()))
    return language.identify(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vocabulary(folder: str | None = None) -> byte_pairs.Codec:
    """A codec for the multilingual byte-pair vocabulary in ``folder``, or that of TOKENIZER_DIR."""
    return byte_pairs.read_codec(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    return byte_pairs.round_trip(read_table(spark, folder, "documents"), vocabulary(), ["doc_id"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = page_text.extract(read_table(spark, folder, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 90 percent of their three-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def packed(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of documents of similar length in tokens."""
    lengths = byte_pairs.token_counts(read_table(spark, folder, "documents"), vocabulary(), ["doc_id"])
    return packing.pack(stored(lengths, "token_counts"), "n_tokens")


def drawn_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Five percent of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fewer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    found = repeated_lines.without_shared_lines(read_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language differ most, and by which terms each stands out."""
    return source_terms.divergence(read_table(spark, folder, "documents"))
