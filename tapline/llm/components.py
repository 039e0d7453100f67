"""Connected components of a graph of ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.text_arrays import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around the node."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Every edge leads down."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge at most, which leads down to a node without any."""
    ends = edges.select("u", F.lit(1).alias("out"), F.expr("u < v").alias("up")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("out"), F.lit(False).alias("up"))
    )
    each = ends.groupBy("u").agg(F.sum("out").alias("out"), F.min("out").alias("target"), F.max("up").alias("up"))
    # counted, since a search for a first row runs one job after the other over the partitions
    return each.where("up OR out > 1 OR (out = 1 AND target = 0)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``edges(u, v)``.

    Each round is stored, and the rounds end when all edges lead straight to
    their component's smallest id. Loops and repeated edges are allowed; edges
    with a null end are ignored.
    """
    now = store(edges.select("u", "v").where("u <> v").distinct(), "component-edges")
    while not _is_settled(now):
        now = store(_small_star(_large_star(now)), "component-edges")
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
