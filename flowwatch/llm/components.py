"""Connected components of a graph given as pairs, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.shared import stored


def _starred(edges: DataFrame, large: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest among them and the node.

    A large star moves only neighbours above the node, a small star those
    below it and the node itself. Neither breaks a component apart.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")) if large else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")).select("of", F.least("of", "low").alias("low"))
    near = both.join(least, F.col("a") == F.col("of"))
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if large else near.select(
        F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("of", "low"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (``a``, ``b``); the root is the smallest node it can reach.

    The number of rounds grows with the logarithm of the longest path. Each
    round is stored, so a lost executor doesn't repeat those before it.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    state = None
    while True:
        # Equal sums over two rounds mean that no edge has moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = stored(_starred(_starred(edges, large=True), large=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
