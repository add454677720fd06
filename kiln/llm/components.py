"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sinks.store import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node: those larger
    than the node, or else those smaller together with the node itself."""
    near = _both_ways(links)
    if not larger:
        near = near.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(least, "a")
    moved = moved.where("b > a").select("b", "low") if larger else moved.select("b", "low").union(least.select("a", "low"))
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of the same orderable type.  Returns
    (node, component).  Links to itself and repeated links change nothing; nodes without
    links do not appear.  Alternating large-star and small-star steps reach a fixed
    point after a number of steps that grows with the logarithm of the longest path.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = seen
        links = stored(_starred(_starred(links, larger=True), larger=False), "links")
