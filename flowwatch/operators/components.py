"""What hangs together through chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (``a``, ``b``); the root is the smallest node of its component.

    Nodes may be of any type with an order. In each round a node takes the
    smallest root among its neighbours and then the root of that root, so a
    chain of length n needs about log n rounds. Every round is stored with a
    checkpoint: a lost executor repeats one round, not all of them.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("root")).checkpoint()
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("low"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "low").alias("by"))
        above = roots.select(F.col("node").alias("at"), F.col("root").alias("top"))
        moved = lower.join(above, F.col("by") == F.col("at")).select("node", "old", F.least("by", "top").alias("root")).checkpoint()
        if moved.where("root != old").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")
