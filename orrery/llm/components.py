"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b: long).

    Every round ties the larger neighbours of a node to its smallest one, then
    the smaller ones; it ends when a round leaves the links unchanged, which
    takes about as many rounds as the logarithm of the largest group.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                  .filter("v > u").distinct(), "components")
    mark = None
    while True:
        both = edges.select("v", "u").union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = (both.filter("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .distinct())
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(low.select("v", F.col("m").alias("u"))).filter("v > u").distinct())
        edges = saved(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    leaves = edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return leaves.union(edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
