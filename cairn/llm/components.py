"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and ``b``) can reach.

    Returns ``node`` and ``component``, one row per node with a link to another one.
    Every turn links the larger neighbours of each node, then the smaller ones, to the
    smallest of them, until all components are stars; that takes a number of turns that
    grows with the logarithm of the longest path.  Each turn is stored, so a lost executor
    repeats one turn at most.  Minima are taken before rows meet, and joins on a node with
    very many links can be split.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(pairs.distinct(), "links"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = smaller.unionByName(smallest.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        now = stored(after, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("a"), "b").distinct()
    return now.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
