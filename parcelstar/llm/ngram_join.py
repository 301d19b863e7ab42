"""Near-duplicate documents: an exact similarity join on word n-grams with a prefix tree.

Documents whose sets of n-grams have a Jaccard similarity of at least ``percent`` are linked; linked
documents form components. All links count, and none is a matter of chance:

1. Equal sets are one node from here on, however many documents have them.
2. Similar sets differ in few items. The range of hash values is cut into more parts than that number
   (it follows from the sizes), so at least one part is equal in both. Nodes with an equal part become
   candidates of each other. Equal parts meet in one sort, which splits even a part that very many
   share over several tasks.
3. Connected candidates are joined in one prefix tree, which shares partial overlaps and prunes by
   remaining length. Candidates with more than ``chunk_items`` items in total are dealt out in chunks,
   each with one common node; what isn't linked to it then meets all other chunks.

Odd input: null texts and texts without words have an empty set and are linked with nothing. Components
are named by ids, so ``near_duplicates`` needs ids that are there and differ; ``without_near_copies`` takes
any. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected
from .prefix_tree import Groups, link
from .shingles import Shingler, mixed
from .tables import stored
from .texts import map_texts

CHUNK_ITEMS = 3_000_000


class Parts:
    """Cuts sets into parts of which similar sets share at least one.

    Sizes fall into classes, so that similar sets are in the same or neighbouring classes. Per class,
    ``differ`` has by how many items a set of it can differ from a similar one that isn't smaller, and
    ``parts`` in how many parts to cut both to find the pair."""

    def __init__(self, percent: int):
        self.percent, self.bounds, self.differ, self.parts = percent, [1], [], []

    def grow(self, size: int) -> None:
        while self.bounds[-1] <= size:
            low, percent = self.bounds[-1], self.percent
            most = low * 100 // percent
            d = (100 - percent) * (most + most * 100 // percent) // (100 + percent)
            self.bounds.append(most + 1)
            self.differ.append(d)
            self.parts.append(d + d // 10 + 3)  # similar sets share the surplus, so one part is no sign yet

    def __call__(self, items: np.ndarray) -> tuple[np.ndarray, int]:
        """Hashes of the parts of a set, as a member of its own class and of the one below, and how many
        of them at least a similar set must share."""
        self.grow(len(items))
        own = bisect_right(self.bounds, len(items)) - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(items, 1), dtype=np.uint64)])
        found, least = [np.zeros(0, np.uint64)], len(items)
        for c in (own, own - 1):
            if c < 0 or not self.differ[c]:
                continue
            k = self.parts[c]
            part = ((items >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype(np.int64)
            counts = np.bincount(part, minlength=k)
            ends = np.cumsum(counts)
            keys = mixed(sums[ends] - sums[ends - counts] + mixed(np.arange(k, dtype=np.uint64), c + 2))
            empty = counts == 0
            shared = k - self.differ[c] - int(empty.sum())
            # Parts without items say nothing; they count only for sets that may share no others.
            found.append(keys[~empty] if shared > 0 else keys)
            least = min(least, max(shared, 1))
        return np.concatenate(found).astype(np.int64), least


def described(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per document: id, ``n_shingles``, ``node`` (a hash of the set, null if empty), ``parts`` and
    ``least``, the number of parts that it shares with any similar one."""
    def setup():
        shingler, cut = Shingler(words), Parts(percent)

        def describe(texts):
            sizes, nodes, parts, least = [], [], [], []
            for items in map(shingler, texts):
                sizes.append(len(items))
                nodes.append(int(mixed(items, 7).sum(dtype=np.uint64).astype(np.int64)) if len(items) else None)
                own, n = cut(items) if len(items) else (items.astype(np.int64), 0)
                parts.append(own)
                least.append(n)
            return [sizes, pa.array(nodes, pa.int64()), parts, pa.array(least, pa.int32())]

        return describe

    return map_texts(docs, [id_col], text_col, "n_shingles long, node long, parts array<long>, least int", setup)


def meeting(batches):
    """Pairs of nodes that share a part, from rows (part, node) in order: each node with the first one
    of its part, the first one with itself, and ``n``, how many parts the pair comes from. A part that
    may go on in another partition is a node itself, linked to that first one."""
    part = first = None
    for batch in batches:
        parts, nodes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(parts):
            continue
        new = np.concatenate([[parts[0] != part], parts[1:] != parts[:-1]])
        run = np.cumsum(new)
        starts = np.flatnonzero(new)
        leaders = np.concatenate([[nodes[0] if first is None else first], nodes[starts]])[run]
        others = np.bincount(run, nodes != leaders) > 0
        # Whether the first and last part here have more nodes elsewhere isn't known: count them.
        others[[0, run[0], run[-1]]] = True
        pairs = np.stack([nodes, leaders], 1)[others[run]]
        if part is None:
            pairs = np.concatenate([pairs, [[parts[0], nodes[0]]]])
        pairs, n = np.unique(pairs, axis=0, return_counts=True)
        part, first = parts[-1], leaders[-1]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(n)], ["a", "b", "n"])
    if part is not None:
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([first]), pa.array([1])], ["a", "b", "n"])


def sharing(sets: DataFrame) -> DataFrame:
    """What :func:`meeting` finds among the parts of ``sets``."""
    rows = sets.select(F.explode("parts").alias("part"), "node")
    ordered = rows.repartitionByRange("part", "node").sortWithinPartitions("part", "node")
    return ordered.mapInArrow(meeting, "a long, b long, n long")


def candidates(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` for the nodes that may have a similar one, by connected candidates.

    Documents that only have a passage in common share few parts, so nodes that share fewer than any
    similar pair does are left out before candidates are connected."""
    shared = sharing(sets).groupBy("a").agg(F.sum("n").alias("_n"))
    enough = sets.select("node", "least").join(shared, sets["node"] == shared["a"]).filter("_n >= least").select("node")
    # Stored first: the sorted parts are off the disks before whole sets are moved.
    near = sets.select("node", "parts").join(stored(enough.distinct(), "near_nodes"), "node", "left_semi")
    return connected(sharing(stored(near, "near_parts")).select("a", "b"))


def joined(texts: DataFrame, by: list[str], words: int, percent: int) -> DataFrame:
    """Links within each group of ``texts`` (columns ``by``, _node, _known, _body): every node with the
    first of its component there. Nodes with an equal ``_known`` are linked already."""
    def work(table: pa.Table) -> pa.Table:
        shingler = Shingler(words)
        rows = {}
        for node, known, text in zip(*(table[c].to_pylist() for c in ("_node", "_known", "_body"))):
            rows.setdefault(node, (known, text))
        nodes = sorted(rows)
        groups, first = Groups(len(nodes)), {}
        for i, node in enumerate(nodes):
            if (known := rows[node][0]) is not None:
                groups.join(i, first.setdefault(known, i))
        link([shingler(rows[node][1]) for node in nodes], percent, groups)
        roots = [nodes[groups.find(i)] for i in range(len(nodes))]
        return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(roots, pa.int64())})

    return texts.groupBy(*by).applyInArrow(work, "a long, b long")


def links(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str, words: int, percent: int,
          chunk_items: int) -> DataFrame:
    """Edges (a, b) between nodes that connect exactly the similar ones."""
    near = candidates(sets)
    near = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    named = sets.groupBy("node").agg(F.min(id_col).alias("_id"), F.max("n_shingles").alias("n"))
    near = stored(near.join(named, "node"), "near")  # leaves out nodes that stand for parts
    chunks = near.groupBy("root").agg(
        F.ceil(F.sum("n") / chunk_items).cast("int").alias("_chunks"), F.min("node").alias("_anchor"), F.count("*").alias("_m"))
    dealt = near.join(chunks.filter("_m > 1"), "root").withColumn(
        "_all", F.sequence(F.lit(0), F.col("_chunks") - 1)).withColumn(
        "_own", F.pmod(F.xxhash64("node"), F.col("_chunks")).cast("int"))
    dealt = stored(dealt.select("_id", F.col("node").alias("_node"), F.col("root").alias("_root"), "_chunks", "_own",
                                (F.col("node") == F.col("_anchor")).alias("_is_anchor"), "_all"), "dealt")
    bodies = docs.select(F.col(id_col).alias("_doc"), F.coalesce(F.col(text_col), F.lit("")).alias("_body"))

    def texts(rows):
        # Both sides grow with the corpus, so this is a shuffle at any size.
        return rows.hint("merge").join(bodies, rows["_id"].eqNullSafe(bodies["_doc"])).drop("_doc", "_id")

    first = dealt.withColumn("_chunk", F.explode(
        F.when(F.col("_is_anchor"), F.col("_all")).otherwise(F.array("_own")))).withColumn("_known", F.lit(None).cast("long"))
    found = stored(joined(texts(first), ["_root", "_chunk"], words, percent).filter("a <> b"), "links")
    large = dealt.filter("_chunks > 1")
    if large.isEmpty():
        return found
    # Nodes of large groups that aren't linked to the common one meet every other chunk.
    label = connected(found)
    label = label.unionByName(label.select(F.col("root").alias("node"), "root").distinct())
    known = large.join(label, large["_node"] == label["node"], "left").withColumn("_known", F.coalesce("root", "_node")).drop("node", "root")
    main = known.filter("_is_anchor").select(F.col("_root").alias("_r"), F.col("_known").alias("_main"))
    known = stored(known.join(main, known["_root"] == main["_r"]).withColumn("_apart", F.col("_known") != F.col("_main")).drop("_r", "_main"), "known")
    apart = known.filter("_apart").withColumn("_b", F.col("_own")).withColumn("_a", F.explode("_all"))
    holds = known.filter("_apart").select(F.col("_root").alias("_r"), F.col("_own").alias("_b")).distinct()
    others = known.join(holds, known["_root"] == holds["_r"]).drop("_r").withColumn("_a", F.col("_own"))
    pairs = apart.unionByName(others).filter("_a <> _b")
    return found.unionByName(joined(texts(pairs), ["_root", "_a", "_b"], words, percent).filter("a <> b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, chunk_items: int = CHUNK_ITEMS) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the least id reachable by links."""
    sets = stored(described(docs, id_col, text_col, words, percent), "sets")
    found = connected(links(docs, sets, id_col, text_col, words, percent, chunk_items))
    nodes = sets.filter("node is not null").groupBy("node").agg(F.min(id_col).alias("_least"))
    nodes = nodes.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("_least").alias("component_id"))
    named = nodes.join(least, "root").select(F.col("node").alias("_n"), "component_id")
    return sets.join(named, sets["node"] == named["_n"], "left").select(
        id_col, "n_shingles", F.coalesce("component_id", F.col(id_col)).alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                        percent: int = 80) -> DataFrame:
    """One document of each component, all columns unchanged.

    Where ids are missing or repeated, rows get a number of their own, so that they are compared and dropped one by one."""
    if docs.groupBy(id_col).count().filter(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        dropped = near_duplicates(docs, id_col, text_col, words, percent).filter(
            F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_dropped"))
        return docs.join(dropped.hint("merge"), docs[id_col] == dropped["_dropped"], "left_anti")
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = stored(docs.toDF(*names).withColumn("row", F.monotonically_increasing_id()), "numbered")
    return without_near_copies(rows, "row", names[docs.columns.index(text_col)], words, percent).select(*names).toDF(*docs.columns)
