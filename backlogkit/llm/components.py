"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """For every ``a`` the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _towards_lowest(edges: DataFrame) -> DataFrame:
    """Hang every neighbour in ``b`` under the smallest node around ``a``."""
    return edges.join(_lowest(edges), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with the smallest node it can reach: (node, root).

    Each pass hangs larger neighbours, then smaller ones, under the smallest node around; trees flatten until
    every node points at its root, in a number of passes that grows with the logarithm of the longest chain.
    Each pass is written to the checkpoint folder. Loops, repeated and null edges don't matter; an empty table
    gives no rows.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        smaller = _towards_lowest(larger).union(_lowest(larger).select("a", F.col("low").alias("b")))
        edges = smaller.where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
