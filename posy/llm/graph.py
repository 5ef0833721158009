"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from posy.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Links are rewired to point at ever smaller neighbours until every node points at the
    smallest of its component.  The number of links never grows, and each pass only joins
    them with one minimum per node.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, seen = stored(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = state
        # Larger neighbours move to the smallest node next to them.
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then each node and its smaller neighbours move to the smallest of those.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        now = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                     .union(least.select("a", "low")).distinct(), "links")
