"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; ``component`` is the smallest node reachable.

    ``links`` has long columns ``a`` and ``b``; direction and repeats don't
    matter.  Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every node points at its smallest one.  Each step is a minimum per
    node, taken before the shuffle, and a join, so a node with very many links
    is not gathered anywhere.
    """
    edges = saved(spark, _tidy(links.select("a", "b")))
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = saved(spark, _tidy(large))
        # Now a > b everywhere: link what a node points at to the smallest of it.
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        small = stars.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(spark, _tidy(small.union(low.select("a", "low"))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _tidy(links: DataFrame) -> DataFrame:
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
