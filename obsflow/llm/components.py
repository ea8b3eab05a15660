"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.shared import stored


def _is_done(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return seen.where("up > 1 or up = 1 and least = 0").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; root is the least node.

    Each pass links every node's larger neighbours to its least neighbour,
    then its smaller ones, so that chains shrink to stars.  A star has one row
    per node, and all aggregates combine before the shuffle.
    """
    current = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_done(current):
        both = current.union(current.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        current = stored(small.select("a", F.col("m").alias("b")).union(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a != b").distinct())
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b")).distinct()
