"""Quality rules for documents and for the hosts they come from.

Each document gets word, symbol and repetition counts and fails on its own when it has fewer than
``MIN_WORDS`` words or when more than ``MAX_REPEATED`` percent of its words lie in 8-word windows
that occur twice or more in it. A host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the spread between hosts, so that a host with two documents is not judged by
them alone. Documents of hosts whose shrunk rate exceeds ``MAX_HOST_RATE`` are rejected as well.

Odd input: a null text has no words; a null host is a host of its own; an empty table gives an empty
result; repeated rows count each time. Other columns are ignored.
"""

from __future__ import annotations

from itertools import count
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .texts import map_texts

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS, MAX_REPEATED, MAX_HOST_RATE = 20, 30, 0.5

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs more than once."""
    n = len(words) - WINDOW + 1
    if n < 2 or len(set(words)) == len(words):
        return 0
    numbers = defaultdict(count().__next__)
    ids = np.fromiter((numbers[w] for w in words), np.uint64, len(words))
    factors = np.random.default_rng(8).integers(1, 1 << 63, WINDOW, dtype=np.uint64) * 2 + 1
    # A random multiple of each position's word number: windows with equal sums are equal but for
    # chances of about one in 2^60.
    mixed = (ids + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    keys = sum(mixed[i:i + n] * factors[i] for i in range(WINDOW))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW:WINDOW + n] -= twice
    return int((np.cumsum(edges)[:-1] > 0).sum())


def counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)] if "\n" in text else []
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def document_counts(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` with the counts of each whole text."""
    return map_texts(docs, carry, text_col, COUNTS, lambda: lambda texts: [*zip(*map(counts, texts))])


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk towards that of all hosts."""
    hosts = judged.groupBy("_host").agg(F.count("*").alias("host_docs"),
                                        F.sum(F.col("base_failed").cast("long")).alias("host_failures"))
    n, rate = F.col("host_docs"), F.col("host_failures") / F.col("host_docs")
    total = hosts.agg(F.count("*"), F.sum(n), F.sum("host_failures"), F.avg(rate), F.var_pop(rate),
                      F.avg(1 / n)).first()
    if not total[0]:
        return hosts.withColumn("host_rate", F.lit(None).cast("double"))
    mean = (total[2] + 1) / (total[1] + 2)
    # The spread between hosts beyond what chance alone gives hosts of their sizes.
    spread = max(total[4] - mean * (1 - mean) * total[5], 1e-6)
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("host_failures") + mean * weight) / (n + weight))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document: id, counts, ``base_failed``, ``kept`` and its host's figures."""
    named = docs.select(F.col(id_col), F.col(host_col).alias("_host"), F.col(text_col).alias("_body"))
    judged = stored(document_counts(named, [id_col, "_host"], "_body").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))), "document_counts")
    hosts = host_rates(judged).withColumnRenamed("_host", "_host_of")
    return judged.join(hosts, F.col("_host").eqNullSafe(F.col("_host_of")), "left").select(
        id_col, *(x.split()[0] for x in COUNTS.split(", ")), "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"),
        "host_docs", "host_failures", "host_rate")
