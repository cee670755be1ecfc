"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties the larger (or the other) neighbours of each node to its smallest neighbour or itself."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    tied = both.join(lowest, F.col("a") == F.col("node"))
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select("b", "a", "low").select(F.explode(F.array("b", "a")).alias("a"), F.col("low").alias("b"))
    return tied.where("a > b")


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one edge to a smaller node that has no such edge itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return nodes.where("up > 1 OR up > 0 AND least = 0").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that isn't that itself.

    ``edges`` has whole numbers ``a`` and ``b``.  Each round ties neighbours to smaller nodes until every
    node hangs on its component's smallest one; the number of edges never grows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    while not _settled(edges):
        edges = materialize(_star(_star(edges, larger=True), larger=False).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
