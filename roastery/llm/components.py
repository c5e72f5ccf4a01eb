"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of comparable ids; direction, repeats and self
    links don't matter, links with a null end are ignored. Each round hangs
    the larger neighbours of every node, then the smaller ones, on the least
    node next to it. Rounds grow with the logarithm of the longest chain.
    Only links are shuffled, minima are combined before the shuffle, and each
    round is stored in the shared checkpoint folder.
    """
    a, b = links.columns
    edges = cut_lineage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.join(least, "node").where("other > node").select("other", "least").distinct().toDF("high", "low")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(least, "high").select("high", "low", "least")
        edges = cut_lineage(
            joined.select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("x"))
            .select("x.high", F.col("x.least").alias("low")).where("high != low").distinct())
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))
