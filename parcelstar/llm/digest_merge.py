"""Exact deduplication by merging sorted digest runs in a tree.

Every input partition turns its documents into one run: distinct text digests in order, each with
the identifier that stays and the number of copies. Runs are then merged ``fan_in`` at a time,
round by round, until one logical run is left, dealt out over the cluster by digest. A text that
makes up a third of the corpus contributes one row per run, not one per copy, to any merge.

Equality is that of the text after lower-casing A-Z only. Digests are SHA-256; the text's byte
length travels with them as part of the key, so groups are only ever formed by texts that agree in
both.

Odd input: a null text counts as empty. Rows that share an identifier and a text are the same
document and get the same verdict; null identifiers lose against any other and are kept only where
a group has nothing else. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

KEY = ["digest", "n_bytes"]
#: Runs merged into one in each round.
FAN_IN = 8


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def merged(runs: DataFrame, keep: str, key: list[str]) -> DataFrame:
    """One merge: per key, the identifier that stays and the number of documents."""
    best = F.min("keep_id") if keep == "smallest" else F.max("keep_id")
    return runs.groupBy(*key).agg(best.alias("keep_id"), F.sum("group_size").alias("group_size"))


def merge_runs(runs: DataFrame, n_runs: int, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs (``run``, digest, n_bytes, keep_id, group_size) into one row per distinct text."""
    while n_runs > fan_in:
        runs = merged(runs.withColumn("run", F.floor(F.col("run") / fan_in)), keep, ["run", *KEY])
        n_runs = -(-n_runs // fan_in)
    return merged(runs, keep, KEY)


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: id, ``keep_id`` (the copy that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text."""
    text = normalised(F.col(text_col))
    digests = stored(
        docs.select(F.col(id_col), text.alias("_text"))
        .select(id_col, F.sha2("_text", 256).alias("digest"), F.octet_length("_text").alias("n_bytes"),
                F.spark_partition_id().alias("run"))
        .sortWithinPartitions(*KEY), "digest_runs")
    # Stored runs keep the partition they came from, so the number of runs is one more than the last.
    last = digests.agg(F.max("run")).first()[0]
    runs = digests.select("run", *KEY, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    runs = merged(runs, keep, ["run", *KEY])
    groups = merge_runs(runs, (last or 0) + 1, keep, fan_in)
    return digests.drop("run").join(groups, KEY, "left").select(
        id_col, "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col(id_col)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep: str = "smallest") -> DataFrame:
    """The documents that stay, all columns unchanged; a document in several rows stays in one of them."""
    pair = equal_texts(docs, id_col, text_col, keep).filter("group_size > 1").groupBy(
        F.col(id_col).alias("_copy_id"), F.col("text_sha256").alias("_copy_digest"))
    copies = stored(pair.agg(F.max("kept").alias("_stays"), F.count("*").alias("_rows")).filter(
        "not _stays or _rows > 1"), "copies")
    keyed = docs.withColumn("_digest_of_text", F.sha2(normalised(F.col(text_col)), 256))

    def matched(pairs, how):
        return keyed.join(pairs.hint("merge"), keyed[id_col].eqNullSafe(pairs["_copy_id"])
                          & (keyed["_digest_of_text"] == pairs["_copy_digest"]), how)

    single = matched(copies, "left_anti").select(*docs.columns)
    repeated = copies.filter("_stays")
    if repeated.isEmpty():
        return single
    return single.union(matched(repeated, "left_semi").dropDuplicates([id_col, "_digest_of_text"]).select(*docs.columns))
