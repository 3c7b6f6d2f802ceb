"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystreams import session


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` from a table in the shared folder, which ends their lineage."""
    folder = session.new_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    that occurs in ``links`` (``a``, ``b``; comparable, never null).

    Links are re-hung instead of followed: each node is tied to the smallest
    node beside it, first from above and then from below, until every component
    is a star around its smallest node. That takes a number of rounds that grows
    with the logarithm of the size. A node's links are reduced to a minimum by
    aggregation and joined back, so no task holds all links of one node."""
    edges = _written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Every larger neighbour moves to the smallest node beside its owner.
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        # Every smaller neighbour, and the owner, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _written(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))).unionByName(
            links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component")).distinct().join(
                edges.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_anti"))
