"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.staging import discard, stage


def _connect_larger(edges: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour (or itself, if smaller) to its larger neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _connect_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours get an edge to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node with a neighbour.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; edges with a NULL end, loops and repeated edges don't matter.
    Two steps alternate until every node points at its component's smallest node: the number of rounds grows with
    the logarithm of the longest chain, and a node with very many neighbours is only ever aggregated or joined.
    """
    current = stage(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        following = stage(_connect_smaller(_connect_larger(current)), "edges")
        discard(current)
        now = tuple(following.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        current = following
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
