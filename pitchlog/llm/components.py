"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Each round points all larger neighbours of an id to its smallest one, then
    all smaller ones, until only stars around the smallest ids remain. Rounds
    grow with the logarithm of the longest path. Minima are combined before
    shuffling, and every round is written, so its lineage stays short.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        joined = large.join(lowest, "u")
        small = joined.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        new = saved(small.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
        # Nothing left to do once every id has one link and no link's end has a link of its own.
        ends = new.select(F.col("v").alias("u")).distinct().join(new, "u", "left_semi")
        settled = new.count() == new.select("u").distinct().count() and ends.isEmpty()
        edges = new
        if settled:
            break
    roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
