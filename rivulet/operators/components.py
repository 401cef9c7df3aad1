"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``), where
    ``component`` is the smallest node that edges lead to.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    node around it, until only stars are left. The number of edges never grows, and minima are
    aggregated before they meet the edges, so a node with a large part of all edges is no
    single group.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def least(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    def ordered(e: DataFrame) -> DataFrame:
        return (e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    edges = materialize(ordered(edges))
    state = None
    while True:
        around = both(edges)
        larger = around.where("b > a").join(least(around), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = least(around).select("a", F.col("m").alias("b"))
        step = ordered(larger.unionByName(near))
        smaller = step.join(least(step), "a")
        edges = materialize(ordered(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smaller.select("a", F.col("m").alias("b")))))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
