"""Connected components of a link table, without gathering links or nodes anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.session import new_output_dir


def _stored(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The links written to the shared work folder and read again, so that no plan grows with the turns."""
    path = new_output_dir(spark, "links")
    links.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Each turn hangs a node's larger neighbours, then its smaller ones, under the smallest
    node next to it (large-star and small-star), which halves long chains. Minimums are
    combined before the shuffle, and a node with very many links is split by adaptive
    joins. Without links the result is empty.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    now = _stored(spark, links.where("a != b").select(low, high).distinct())
    seen = None
    while True:
        # Nodes may be any 64-bit numbers, whose sums need more room.
        sums = now.agg(F.count("*"), *[F.sum(c.cast("decimal(20,0)")) for c in (F.col("low"), F.xxhash64("low", "high"))]).first()
        if sums == seen or not sums[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = sums
        both = now.union(now.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (
            both.where("other > node").join(smallest, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        ).distinct()
        smaller = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smaller, "high").select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        now = _stored(spark, small.where("low != high").distinct())
