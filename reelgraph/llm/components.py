"""Connected components of a graph given as links, in few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import part_of, saved


def _attach(links: DataFrame) -> DataFrame:
    """Link each node and its neighbours to the smallest of them: links are (a, b) with b the candidate."""
    links = links.withColumn("part", part_of("b"))
    # A node with very many links meets its minimum part by part, in many tasks.
    smallest = links.groupBy("a").agg(F.min("b").alias("low"), F.collect_set("part").alias("parts"))
    return links.join(smallest.select("a", "low", F.explode("parts").alias("part")), ["a", "part"]).drop("part")


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of links (a, b) but the roots.

    Rounds alternate between linking a node's larger neighbours and its smaller
    ones to the smallest (large-star and small-star), until nothing changes. The
    number of links never grows, and a node with very many links needs only its
    minimum in one place.
    """
    now = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == mark or total[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = total
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _attach(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        large = large.distinct()
        small = _attach(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").unionByName(small.select("a", F.col("low").alias("b")))
        now = saved(small.distinct(), "links")
