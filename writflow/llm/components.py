"""Connected components of a table of links, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b); the component is its smallest node.

    Each round points every node's neighbours at the smallest node it knows,
    first the larger neighbours and then the smaller ones, until nothing
    changes. This takes a number of rounds that grows with the logarithm of
    the longest chain. Every round's links are kept in the checkpoint folder.
    Links of a node with itself, repeated links and null nodes are ignored.
    """
    links = links.select("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = checkpointed(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = larger.distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
