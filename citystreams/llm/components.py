"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystreams.llm.grouping import with_group_summary
from citystreams.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    ``edges`` has ``a`` and ``b`` of one orderable type. Each round links every
    node's larger neighbours, then its smaller ones, to the smallest of all, so
    that paths shrink to stars within logarithmically many rounds. Nodes that
    only have edges to themselves, or nulls, are left out."""
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while True:
        both = stored(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
        large = with_group_summary(both, ["a"], "b").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "group_pick").alias("b")).distinct()
        small = with_group_summary(stored(large, "edges"), ["a"], "b")
        edges = stored(small.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("group_pick").alias("b")), F.struct(F.col("b").alias("a"), F.col("group_pick").alias("b"))
        )).alias("e")).select("e.a", "e.b").where("a <> b").distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
