"""Drawing documents that resemble a target corpus.

Runs of one to three words fall into buckets by a checksum. A bucket gains where it is more frequent in the
target than in the documents, by the logarithm of the ratio of both shares, smoothed by one. A document's
weight is the sum of its runs' gains, looked up in one array. With random noise of a Gumbel distribution
added, the documents with the highest scores are a draw without replacement in proportion to the exponential of their
weights. The lowest score drawn is found by ``cutoff.kth``; only the documents drawn are sorted.

Odd input: a null or empty text has no words and weighs 0; documents with less than ``MIN_WORDS`` words are
never drawn. Equal scores go by the smaller id, null ids last, and rows that repeat an id are drawn one by
one. Tables without rows give no draws. Only the columns named are read.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import cutoff
from .tables import stored
from .texts import flat_map_texts, map_texts

BUCKETS = 10_000
MIN_WORDS = 20
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LOWERED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def run_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWERED).split()
    spaced = [b" " + word for word in words]
    # A checksum can be carried on from that of the words before.
    one = [*map(crc32, words)]
    two = [*map(crc32, spaced[1:], one)]
    three = [*map(crc32, spaced[2:], two)]
    return len(words), np.array(one + two + three, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def setup():
        def count(groups):
            total = np.zeros(BUCKETS, np.int64)
            for texts, in groups:
                for text in texts:
                    total += np.bincount(run_buckets(text)[1], minlength=BUCKETS)
            used = np.flatnonzero(total)
            yield [used, total[used]]

        return count

    found = flat_map_texts(docs, [], text_col, "bucket long, n long", setup).groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a document's weight, in thousandths."""
    share = (target + 1.0) * (docs.sum() + float(BUCKETS)) / ((docs + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weights(docs: DataFrame, gain: np.ndarray, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` with ``n_words``, ``n_features`` (runs) and ``weight`` of each text."""
    def setup():
        def work(texts):
            found = [run_buckets(text) for text in texts]
            return [[n for n, _ in found], [len(x) for _, x in found], [int(gain[x].sum()) for _, x in found]]

        return work

    return map_texts(docs, carry, text_col, "n_words long, n_features long, weight long", setup)


def noise(id_col: str, seed: int):
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def ranked(drawn: DataFrame, order: list[str]) -> DataFrame:
    """``drawn`` with ``rank`` from 1 in the given order: sorted in ranges, numbered within each, and moved on by the
    sizes of those before."""
    rows = stored(drawn.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "drawn")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))  # one row per partition
    return rows.join(F.broadcast(starts), part == F.col("_part")).select(
        *drawn.columns, (F.col("_start") + place + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             percent: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: id (a whole number), ``n_features``, ``weight``, ``score`` and ``rank``.
    ``percent`` of the documents that are long enough are drawn and ranked from 1, the highest score first;
    all others have a null rank."""
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    weighed = weights(docs, gain, [id_col], text_col)
    scores = weighed.withColumn("score", F.col("weight") + noise(id_col, seed)).sortWithinPartitions(F.desc("score"))
    scores = stored(scores.select(
        id_col, "n_features", "weight", "score", (F.col("n_words") >= MIN_WORDS).alias("_long"),
        (-F.col("score")).alias("_first"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("_second"),
        F.monotonically_increasing_id().alias("_third")), "scores")
    key = ["_first", "_second", "_third"]
    able = scores.filter("_long")
    last = cutoff.kth(able.select(*key), able.count() * percent // 100)
    out = [id_col, "n_features", "weight", "score"]
    if last is None:
        return scores.select(*out, F.lit(None).cast("long").alias("rank"))
    limit = F.struct(*(F.lit(x).cast("long").alias(name) for x, name in zip(last, key)))
    drawn = F.col("_long") & (F.struct(*key) <= limit)
    return scores.filter(~drawn).select(*out, F.lit(None).cast("long").alias("rank")).union(
        ranked(scores.filter(drawn), key).select(*out, "rank"))
