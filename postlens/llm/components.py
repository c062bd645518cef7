"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.sinks import stage


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("u") != F.col("v")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbourhood."""
    both = pairs.union(pairs.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return _distinct(both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    down = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("low"))
    return _distinct(down.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", F.col("low").alias("v"))))


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, component (its smallest node).

    ``links`` has two columns of node numbers. Alternating star steps shorten
    all paths until each component is one star; a node's neighbours are only
    ever summed up or joined, never gathered in one place. Each step is staged
    on shared storage, so a lost executor repeats one step at most.
    """
    a, b = links.columns
    pairs = stage(_distinct(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")), "links")
    seen = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        pairs = stage(_small_star(_large_star(pairs)), "links")
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
