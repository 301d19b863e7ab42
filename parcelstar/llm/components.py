"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``m``, the least of a and all its neighbours. The minimum is taken before
    the shuffle, and the join can be split where one node has very many edges."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("_a"), F.least("a", "m").alias("m"))
    return edges.join(least, edges["a"] == least["_a"]).drop("_a")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for every node of the undirected ``edges``
    (columns ``a`` and ``b``). Nodes without an edge to another node are left out.

    Each round links neighbours to the least node around, first the larger ones, then the smaller
    (large-star and small-star), which ends after a number of rounds that grows with the logarithm of
    the longest path. Every round is stored."""
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_least(large).select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").filter("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
