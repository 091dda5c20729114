"""Groups of linked keys: connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import publish


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group): every node of ``links`` (columns a, b) with the smallest node it can reach.

    Each round first ties the larger neighbours of every node to its smallest one, then the
    smaller ones, and stores the links that result.  Chains fold up, so the number of rounds
    grows with the logarithm of the longest chain and not with its length, and a lost executor
    repeats one round at most.  A node with very many links costs a grouped minimum,
    taken before the shuffle, and a join whose hot side can be split.
    """
    edges = publish(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ways.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = ways.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = publish(lower.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("group"))
