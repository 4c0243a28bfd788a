"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.words import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest reachable node per node of ``edges`` (``a``, ``b``: non-null longs).

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the
    graph no longer changes.  Each step is a partial aggregate and a join, and
    its result is written to the shared folder, so lost executors cost one step
    at most.  Only two sums per step reach the driver.  Returns ``node`` and
    ``component`` for every node that has an edge to another one.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(),
                   spark, "edges")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), spark, "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.groupBy(F.col("b").alias("node")).agg(F.min("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()
