"""Groups of rows that are joined by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.sources.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, least`` for every node linked to another: the smallest node that links (``a``, ``b``) reach.

    In each pass a node takes the smallest label next to it, then that label's own label, so labels
    travel ever longer ways.  Both steps are joins and minimums with a map-side part: a node with
    very many links is spread over tasks.  Links that repeat, point both ways or lead from a node to
    itself do no harm; a null end links nothing.
    """
    links = links.where("a <> b")
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")), "labels")
    while True:
        known = labels.select(F.col("node").alias("_node"), F.col("least").alias("_least"))
        near = (both.join(known, F.col("b") == F.col("_node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("_least").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("least").alias("before"), F.least("least", "near").alias("now"))
        moved = stored(lower.join(known, F.col("now") == F.col("_node"))
                       .select("node", "before", F.least("now", "_least").alias("least")), "labels")
        labels = moved.select("node", "least")
        if moved.where("before <> least").isEmpty():
            return labels
