"""Connected components of a graph of any size, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.saved import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is linked to) for every node in ``links``.

    ``links`` has two columns of one type, in either direction; nulls and
    links from a node to itself are ignored. Every round first ties each
    node's larger neighbours to its least neighbour and then ties the rest the
    same way, until only stars remain. A node's neighbours are never
    collected, and rounds grow with the logarithm of the longest path.
    """
    a, b = links.columns
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    stars = saved(links.where(f"`{a}` <> `{b}`").select(high, low).distinct())
    state = None
    while True:
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        stars = smaller.select(F.col("root").alias("node"), F.col("least")).where("node <> least")
        stars = saved(stars.union(smaller.select("node", "least")).distinct().toDF("high", "low"))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            roots = stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
            return roots.union(stars.select("low", "low").distinct())
        state = now
