"""How the vocabulary of each source differs from that of its language and of the other sources.

Documents are taken in blocks of some megabytes. A task counts the chunks between white space in each document
of a block and numbers the block's distinct chunks. The distinct chunks of all blocks are dealt out by a checksum,
so that each one that occurs anywhere is cut into terms once. The terms then return to the blocks that hold the
chunk, where occurrences and documents are counted per language, source and term. These counts are dealt out by
term and added up. A word in all documents is one entry per block on each of these ways, so that no task gets all of it.

Chunks and terms hold no blanks and travel as long strings joined by them, numbers as compressed arrays; a row per
word would cost several times as much.

Shares are whole billionths, smoothed by two occurrences a term, and the divergence of two shares is their squared
difference over their sum. All of it is computed in whole numbers.

Odd input: null texts, languages and sources count as empty. Every row is a document of its own, also where
it repeats an id. A source without terms is compared all the same. An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .texts import flat_map_texts

#: What lies between terms once A-Z are lower-cased: all of ASCII but letters.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
UNIT = 1_000_000_000
#: Text in a block. The larger blocks are, the fewer times a chunk travels to and fro.
BLOCK_BYTES = 32 << 20
CHUNKS_A_PART = 250_000
CELLS_A_GROUP = 250_000
TERMS_AT_ONCE = 4096
PAIRS_AT_ONCE = 250_000


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^31 as their compressed differences."""
    return pa.compress(np.diff(numbers, prepend=0).astype(np.int32).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.int32), dtype=np.int64)


class Block:
    """Documents whose chunks are counted together."""

    def __init__(self):
        self.names, self.found, self.n_bytes = [], [], 0
        self.chunks = defaultdict(count().__next__)

    def add(self, lang: str, source: str, text: str) -> None:
        words = text.encode("utf-8", "surrogatepass").split()
        numbers = np.fromiter(map(self.chunks.__getitem__, words), np.int32, len(words))
        self.names.append((lang, source))
        self.found.append(np.unique(numbers, return_counts=True))
        self.n_bytes += len(text)

    def row(self) -> list:
        langs, sources = zip(*self.names)
        numbers, times = map(np.concatenate, zip(*self.found))
        sizes = [len(x) for x, _ in self.found]
        chunks = b" ".join(self.chunks).decode("utf-8", "surrogatepass")
        return [[x] for x in (langs, sources, sizes, packed(numbers), packed(times), chunks, len(self.chunks))]


def chunk_blocks(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """One row per block: languages and sources of its documents, how many distinct chunks (``sizes``) each
    holds, which (``numbers``), and how many ``times``; then all ``n_chunks`` distinct chunks of the block."""
    def setup():
        def blocks(groups):
            block = Block()
            for langs, sources, texts in groups:
                for row in zip(langs, sources, texts):
                    block.add(*row)
                if block.n_bytes >= BLOCK_BYTES:
                    yield block.row()
                    block = Block()
            if block.names:
                yield block.row()

        return blocks

    named = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_col), F.lit("")).alias("source"), F.col(text_col).alias("body"))
    return flat_map_texts(named, ["lang", "source"], "body", (
        "langs array<string>, sources array<string>, sizes array<long>, numbers binary, times binary, chunks string, "
        "n_chunks long"), setup)


def dealt(words: list[str], n_parts: int) -> Iterator[tuple[int, np.ndarray, str]]:
    """Each part's number, the places of its words, and these words, joined by blanks."""
    part = np.fromiter((crc32(word.encode("utf-8", "surrogatepass")) % n_parts for word in words), np.int64, len(words))
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(words)]):
        here = order[start:end]
        yield int(part[here[0]]), here, " ".join([words[i] for i in here.tolist()])


def dealt_chunks(blocks: DataFrame, n_parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, chunks in zip(*(column.to_pylist() for column in batch.columns)):
                rows = [(home, part, packed(at), len(at), words) for part, at, words in dealt(chunks.split(" "), n_parts)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["home", "part", "numbers", "n", "words"])

    return blocks.filter("n_chunks > 0").select("block", "chunks").mapInArrow(
        run, "home long, part long, numbers binary, n long, words string")


def cut(pieces: pa.Table) -> pa.Table:
    """The same pieces with the terms of each chunk, joined by blanks, on a line of its own."""
    chunks = pa.array([chunk for words in pieces["words"].to_pylist() for chunk in words.split(" ")]).dictionary_encode()
    terms = pc.utf8_trim(pc.replace_substring_regex(pc.ascii_lower(chunks.dictionary), BETWEEN, " "), " ")
    found = terms.take(chunks.indices).to_pylist()
    ends = np.cumsum(pieces["n"].to_numpy()).tolist()
    lines = ["\n".join(found[a:b]) for a, b in zip([0, *ends], ends)]
    return pieces.select(["home", "numbers", "n"]).append_column("terms", pa.array(lines, pa.string()))


def block_counts(block: pa.Table, pieces: pa.Table, n_parts: int) -> pa.Table:
    """Occurrences and documents per language, source and term in one block, dealt out by term."""
    block = {name: block[name][0].as_py() for name in block.column_names}
    numbers = [unpacked(data, n) for data, n in zip(pieces["numbers"].to_pylist(), pieces["n"].to_pylist())]
    lists = pc.split_pattern(pc.split_pattern(pieces["terms"].combine_chunks(), "\n").flatten(), " ")
    number = np.repeat(np.concatenate([*numbers, np.zeros(0, np.int64)]), pc.list_value_length(lists).to_numpy())
    terms = lists.flatten().dictionary_encode()
    order = np.argsort(number, kind="stable")
    number, term = number[order].astype(np.int32), terms.indices.to_numpy()[order].astype(np.int64)
    del lists, order
    ends = np.cumsum(block["sizes"])
    chunks, times = (unpacked(block[name], ends[-1]).astype(np.int32) for name in ("numbers", "times"))
    named = list(zip(block["langs"], block["sources"]))
    groups = {name: i for i, name in enumerate(dict.fromkeys(named))}
    group_of = np.array([groups[name] for name in named], np.int64)

    def counted(start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cells of the documents from ``start`` to ``end``, their occurrences and documents."""
        here = slice(ends[start] - block["sizes"][start], ends[end - 1])
        doc = np.repeat(np.arange(start, end), block["sizes"][start:end])
        # A chunk holds any number of terms: repeat each pair of document and chunk for each of them.
        first = np.searchsorted(number, chunks[here])
        size = np.searchsorted(number, chunks[here], side="right") - first
        pair = np.repeat(np.arange(len(doc)), size)
        found = term[np.arange(len(pair)) + np.repeat(first - np.cumsum(size) + size, size)]
        # Cells are in order of terms, so that each term is written once with its number of cells.
        cells, cell = np.unique(found * len(groups) + group_of[doc[pair]], return_inverse=True)
        _, once = np.unique(doc[pair] * len(terms.dictionary) + found, return_index=True)
        return cells, np.bincount(cell, times[here][pair], len(cells)).astype(np.int64), np.bincount(cell[once], minlength=len(cells))

    # Whole documents at a time, as the arrays for all pairs of a block would take ten times the block's memory.
    starts = np.flatnonzero(np.diff(ends // PAIRS_AT_ONCE, prepend=-1)).tolist()
    cells, n, n_docs = map(np.concatenate, zip(*map(counted, starts, [*starts[1:], len(ends)])))
    cells, cell = np.unique(cells, return_inverse=True)
    n, n_docs = (np.bincount(cell, x, len(cells)).astype(np.int64) for x in (n, n_docs))
    term, group = np.divmod(cells, len(groups))
    ends = np.searchsorted(term, np.arange(len(terms.dictionary) + 1))
    rows = []
    for part, at, words in dealt(terms.dictionary.to_pylist(), n_parts):
        sizes = ends[at + 1] - ends[at]
        here = np.arange(sizes.sum()) + np.repeat(ends[at] - np.cumsum(sizes) + sizes, sizes)
        rows.append((part, *map(list, zip(*groups)), words, packed(sizes), len(at), len(here), *(packed(x[here]) for x in (group, n, n_docs))))
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * len(COUNTS), COUNTS.values())], [*COUNTS])


TEXTS = pa.list_(pa.string())
COUNTS = {"part": pa.int64(), "langs": TEXTS, "sources": TEXTS, "terms": pa.string(), "sizes": pa.binary(), "n_terms": pa.int64(),
          "n_cells": pa.int64(), "groups": pa.binary(), "n": pa.binary(), "n_docs": pa.binary()}


def added_up(rows: pa.Table, min_docs: int) -> pa.Table:
    """Occurrences per language, source and term over all blocks, for terms in enough documents of the language."""
    groups, langs = defaultdict(count().__next__), defaultdict(count().__next__)
    words, group, n, n_docs, sizes = [], [], [], [], []
    for row in rows.to_pylist():
        words += row["terms"].split(" ")
        sizes.append(unpacked(row["sizes"], row["n_terms"]))
        known = np.array([groups[name] for name in zip(row["langs"], row["sources"])])
        group.append(known[unpacked(row["groups"], row["n_cells"])])
        n.append(unpacked(row["n"], row["n_cells"]))
        n_docs.append(unpacked(row["n_docs"], row["n_cells"]))
    group, n, n_docs, sizes = map(np.concatenate, (group, n, n_docs, sizes))
    terms = pa.array(words, pa.string()).dictionary_encode()
    term = np.repeat(terms.indices.to_numpy().astype(np.int64), sizes)
    lang = np.array([langs[name] for name, _ in groups])
    cells, cell = np.unique(term * len(groups) + group, return_inverse=True)
    n = np.bincount(cell, n).astype(np.int64)
    n_docs = np.bincount(cell, n_docs).astype(np.int64)
    term, group = np.divmod(cells, len(groups))
    _, first, in_lang = np.unique(term * len(langs) + lang[group], return_index=True, return_inverse=True)
    kept = np.flatnonzero((np.bincount(in_lang, n_docs) >= min_docs)[in_lang] & (terms.dictionary.take(pa.array(term)).to_numpy(False) != ""))
    heads = np.zeros(len(cells), np.int64)
    heads[first] = 1
    names = [*groups]
    at = group[kept].tolist()
    return pa.table({
        "lang": pa.array([names[i][0] for i in at], pa.string()), "source": pa.array([names[i][1] for i in at], pa.string()),
        "term": terms.dictionary.take(pa.array(term[kept])), "n": n[kept],
        "lang_n": np.bincount(in_lang, n).astype(np.int64)[in_lang[kept]], "head": heads[kept]})


def kept_terms(blocks: DataFrame, min_docs: int) -> DataFrame:
    """Per language, source and term: occurrences ``n`` there and ``lang_n`` in the language. ``head`` is 1 in one row of each
    language and term. ``blocks`` must be stored."""
    n_parts = -(-(blocks.agg(F.sum("n_chunks")).first()[0] or 0) // CHUNKS_A_PART) or 1
    returned = dealt_chunks(blocks, n_parts).groupBy("part").applyInArrow(cut, "home long, numbers binary, n long, terms string")
    counted = blocks.drop("chunks").groupBy("block").cogroup(returned.groupBy("home")).applyInArrow(
        lambda block, pieces: block_counts(block, pieces, n_parts),
        "part long, langs array<string>, sources array<string>, terms string, sizes binary, n_terms long, n_cells long, "
        "groups binary, n binary, n_docs binary")
    return counted.groupBy("part").applyInArrow(
        lambda rows: added_up(rows, min_docs), "lang string, source string, term string, n long, lang_n long, head long")


def share(n: Column, total: Column, vocabulary: Column) -> Column:
    """The smoothed share in billionths, from 1. Decimals keep the product exact beyond 64 bits."""
    above = F.lit(UNIT).cast("decimal(10)") * (n + 2).cast("decimal(20)")
    return F.call_function("div", above, (total + 2 * vocabulary).cast("decimal(20)")) + 1


def pair_sums(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """The divergence of every two sources of a language, summed over the terms of one group."""
    names = sources["source"].to_pylist()
    total = sources["total"].to_pylist()
    vocabulary = sources["vocabulary"][0].as_py() or 0
    row = {name: i for i, name in enumerate(names)}
    at = np.array([row[s] for s in cells["source"].to_pylist()], np.int64)
    terms = cells["term"].combine_chunks().dictionary_encode()
    term, n = terms.indices.to_numpy(), cells["n"].to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    for start in range(0, len(terms.dictionary), TERMS_AT_ONCE):
        here = (term >= start) & (term < start + TERMS_AT_ONCE)
        shares = np.zeros((len(names), min(TERMS_AT_ONCE, len(terms.dictionary) - start)), np.int64)
        shares[at[here], term[here] - start] = n[here]
        for i, counted in enumerate(shares):
            used, where = np.unique(counted, return_inverse=True)
            # Python's whole numbers have no limit; distinct counts are few.
            below = total[i] + 2 * vocabulary
            shares[i] = np.array([1 + UNIT * (x + 2) // below for x in used.tolist()], np.int64)[where]
        for i, own in enumerate(shares[:-1]):
            others = shares[i + 1:]
            sums[i, i + 1:] += ((own - others) ** 2 // (own + others)).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(one), pa.string()),
                     "source": pa.array([names[i] for i in one], pa.string()),
                     "item": pa.array([names[i] for i in other], pa.string()), "value": (sums + sums.T)[one, other]})


def divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, lang_col: str = "lang",
               source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per language and source, ranked by ``value``: all other sources of the language (``part`` is ``pair``)
    and the ``top_terms`` terms that the source has more of than its language (``term``). Terms in less than
    ``min_docs`` documents of a language don't count."""
    blocks = chunk_blocks(docs, lang_col, source_col, text_col).withColumn("block", F.monotonically_increasing_id())
    blocks = stored(blocks, "chunk_blocks")
    kept = stored(kept_terms(blocks, min_docs), "kept_terms")

    langs = kept.groupBy("lang").agg(F.sum("head").alias("vocabulary"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    named = blocks.select(F.explode(F.arrays_zip("langs", "sources")).alias("s")).select("s.langs", "s.sources")
    sources = named.distinct().toDF("lang", "source").join(totals, ["lang", "source"], "left")
    sources = stored(sources.join(langs, "lang", "left").na.fill(0), "sources")

    # Terms of a language are dealt out in groups, each of which sees all of the language's sources.
    n_groups = -(-kept.count() // CELLS_A_GROUP) or 1
    part = F.pmod(F.xxhash64("term"), F.lit(n_groups))
    cells = kept.select("lang", "source", "term", "n", part.alias("part"))
    seen = sources.select("*", F.explode(F.expr(f"sequence(0L, {n_groups - 1}L)")).alias("part"))
    pairs = cells.groupBy("lang", "part").cogroup(seen.groupBy("lang", "part")).applyInArrow(
        pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p")
    whole = share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("q")
    shares = kept.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), own, whole)
    typical = shares.filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def listed(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return listed(pairs, "pair").union(listed(typical, "term").filter(F.col("rank") <= top_terms))
