"""Removing lines that many documents share.

Lines are compared without white space around them and with A-Z lower-cased. Each task reports the lines of
its documents as 128-bit hashes, so that a line in a third of all documents is a few rows, not one per
document. Lines found in enough documents go into shards, each with a minimal perfect hash that leads to a
fingerprint and a count (``perfect_hash``). Documents look their lines up in these arrays where they are, and
neither texts nor lines are shuffled to meet each other.

Tasks hold ``LINES_AT_ONCE`` shared lines at most, some 13 bytes each. Where there are more, the documents go
through the shards in several passes; the result is the same.

Odd input: a null or empty text is one empty line. Lines that are empty once stripped always stay. A text that loses all
lines is empty. Rows that repeat an id are documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .perfect_hash import CountIndex
from .tables import stored
from .texts import flat_map_texts, map_texts

BLANKS = " \t\n\v\f\r"
LINES_A_SHARD = 250_000
LINES_AT_ONCE = 20_000_000


def line_keys(lines: list[str], min_chars: int) -> list[bytes]:
    """A hash of each line as it is compared, empty for lines with less than ``min_chars`` characters."""
    def key(line: str) -> bytes:
        return blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()

    bare = [line.strip(BLANKS) for line in lines]
    return [key(line) if len(line) >= min_chars else b"" for line in bare]


def as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int = 1, text_col: str = "text") -> DataFrame:
    """Hashes (``a``, ``b``) of the lines found in at least ``min_docs`` documents, and their number ``n_docs``."""
    def setup():
        def count(groups: Iterator[list[list[str]]]):
            for texts, in groups:
                found = Counter()
                for text in texts:
                    found.update({*line_keys(text.split("\n"), min_chars)} - {b""})
                keys = as_numbers([*found]).view(np.int64)
                yield [keys[:, 0], keys[:, 1], np.fromiter(found.values(), np.int64, len(found))]

        return count

    found = flat_map_texts(docs, [], text_col, "a long, b long, n long", setup)
    return found.groupBy("a", "b").agg(F.sum("n").alias("n_docs")).filter(F.col("n_docs") >= min_docs)


ARRAYS = {"words": np.uint64, "before": np.int64, "fingerprints": np.uint64, "counts": np.int64}


def built(rows: pa.Table) -> pa.Table:
    """The index of a shard, in one row."""
    keys = np.stack([rows["a"].to_numpy(), rows["b"].to_numpy()], axis=1).view(np.uint64)
    index = CountIndex(keys, rows["n_docs"].to_numpy())
    arrays = {name: pa.array([getattr(index, name).tobytes()], pa.binary()) for name in ARRAYS}
    return pa.table({"shard": rows["shard"][:1], "starts": pa.array([index.starts], pa.list_(pa.int64())), **arrays})


def loaded(row) -> CountIndex:
    index = CountIndex.__new__(CountIndex)
    index.starts = row["starts"]
    for name, kind in ARRAYS.items():
        setattr(index, name, np.frombuffer(row[name], kind))
    return index


def without_lines(docs: DataFrame, shards: list[CountIndex], first: int, n_shards: int, min_docs: int,
                  min_chars: int, carry: list[str]) -> DataFrame:
    """``docs`` (``carry``, text, n_lines, n_dropped) without the lines that the shards from number ``first``
    on count in ``min_docs`` documents or more."""
    sent = docs.sparkSession.sparkContext.broadcast(shards)

    def setup():
        found = sent.value

        def work(texts):
            split = [text.split("\n") for text in texts]
            keys = [key for lines in split for key in line_keys(lines, min_chars)]
            numbers = as_numbers([key or bytes(16) for key in keys])
            shard = numbers[:, 0].view(np.int64) % n_shards - first
            drop = np.zeros(len(keys), bool)
            for i in np.unique(shard[(shard >= 0) & (shard < len(found))]):
                here = np.flatnonzero(shard == i)
                drop[here] = found[i](numbers[here]) >= min_docs
            drop &= np.fromiter(map(bool, keys), bool, len(keys))
            kept, dropped, at, drop = [], [], 0, drop.tolist()
            for text, lines in zip(texts, split):
                gone = drop[at:at + len(lines)]
                at += len(lines)
                dropped.append(sum(gone))
                kept.append("\n".join([line for line, out in zip(lines, gone) if not out]) if dropped[-1] else text)
            return [kept, dropped]

        return work

    kept = map_texts(docs, [*carry, "n_lines", "n_dropped"], "text", "_kept string, _now long", setup)
    n_dropped = (F.col("n_dropped") + F.col("_now")).alias("n_dropped")
    return kept.select(*carry, F.col("_kept").alias("text"), "n_lines", n_dropped)


def without_shared_lines(docs: DataFrame, carry: list[str], min_docs: int = 10, min_chars: int = 1,
                         text_col: str = "text", lines_a_shard: int = LINES_A_SHARD,
                         lines_at_once: int = LINES_AT_ONCE) -> DataFrame:
    """The columns ``carry`` with ``text`` without shared lines, ``n_lines`` before and ``n_dropped``."""
    lines = stored(shared_lines(docs, min_docs, min_chars, text_col), "shared_lines")
    n_shards = -(-lines.count() // lines_a_shard) or 1
    shards = lines.withColumn("shard", F.pmod("a", F.lit(n_shards)).cast("int")).groupBy("shard").applyInArrow(
        built, ", ".join(["shard int, starts array<bigint>", *(f"{name} binary" for name in ARRAYS)]))
    shards = stored(shards, "line_index")
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_lines = (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long")
    found = docs.select(*carry, text.alias("text"), n_lines.alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    step = max(1, lines_at_once // lines_a_shard)
    empty = CountIndex(np.zeros((0, 2), np.uint64), np.zeros(0, np.int64))
    for first in range(0, n_shards, step):
        rows = {r["shard"]: loaded(r) for r in shards.filter(F.col("shard").between(first, first + step - 1)).collect()}
        if first:
            found = stored(found, "fewer_lines")
        here = [rows.get(i, empty) for i in range(first, min(first + step, n_shards))]
        found = without_lines(found, here, first, n_shards, min_docs, min_chars, carry)
    return found
