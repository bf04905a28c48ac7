"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (a, b) with the smallest node reachable from it.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to its smallest neighbour, then the node and its smaller neighbours.
    The number of rounds grows with the logarithm of the longest path; minima
    are aggregated before each shuffle, so a node with very many neighbours is
    no burden. Each round's edges are written to the shared folder.
    """
    edges = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        after = staged(small.where("a <> b").distinct(), "edges")
        # Done when the edges are stars: every node has one edge, to a node that has none of its own.
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        edges = after
