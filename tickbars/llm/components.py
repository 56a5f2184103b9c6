"""Connected components of a graph of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickbars.plans.workspace import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node around it.  Every link
    stays one row, and the rounds grow with the logarithm of a component's size.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
        larger = both.withColumn("m", smallest).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = F.min("b").over(Window.partitionBy("a"))
        smaller = larger.withColumn("m", smallest)
        linked = smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smaller.select("a", F.col("m").alias("b"))).distinct()
        before, stars = stars, stored(linked, "links")
        discard(before)
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0])
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
