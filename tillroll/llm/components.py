"""Connected components of a large graph, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``links`` (``a``, ``b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Smallest neighbours
    are partial aggregates and joined back, so a node with very many links is
    not gathered in one task.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(least, "a").where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        lower = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(lower.union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now
