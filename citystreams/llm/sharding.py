"""Shards of near equal size that keep equal texts together."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystreams.llm.grouping import slice_of
from citystreams.llm.storage import stored

#: Groups of documents that one task schedules.
BATCH = 50_000


def longest_first(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The largest group first, each to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        load, shard = heap[0]
        chosen[item] = shard
        heapq.heapreplace(heap, (load + int(sizes[item]), shard))
    return chosen


def balanced(groups: DataFrame, shards: int, batch: int = BATCH) -> DataFrame:
    """Assign each group (``key`` binary, ``size``) a shard.

    Batches of groups are scheduled side by side, each into its own ``shards``
    bundles. The bundles are then scheduled in the same way, until one batch
    holds them all."""
    parts = -(-groups.count() // batch) or 1
    dealt = groups.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))

    def schedule(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key", ignore_index=True)
        return part.assign(shard=longest_first(part["size"].to_numpy(), shards))

    placed = stored(dealt.groupBy("part").applyInPandas(schedule, "key binary, size long, part long, shard long"), "shards")
    if parts == 1:
        return placed.select("key", "shard")
    bundle = F.encode(F.concat_ws(":", "part", "shard"), "utf-8")
    placed = placed.select("key", "size", bundle.alias("bundle"))
    above = balanced(placed.groupBy(F.col("bundle").alias("key")).agg(F.sum("size").alias("size")), shards, batch)
    return placed.join(above.withColumnRenamed("key", "bundle"), "bundle").select("key", "shard")


def shard_documents(docs: DataFrame, shards: int = 8, batch: int = BATCH) -> DataFrame:
    """Deal documents into shards of near equal bytes, equal texts together.

    Returns per row: doc_id, ``size`` (UTF-8 bytes of the text plus 1),
    text_crc32, shard and ``slot``, its gapless place in the shard. Null counts
    as the empty text. A group of equal texts larger than a shard's share makes
    that shard larger. Repeated rows each get a slot; other columns are
    ignored; an empty table gives no rows."""
    body = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(F.encode(body, "utf-8")).alias("text_crc32"),
        F.unhex(F.sha2(body, 256)).alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    shard_of = stored(balanced(groups, shards, batch), "group-shards")
    blocks = 1 + rows.count() // batch
    placed = stored(rows.join(shard_of, "key").drop("key").withColumn("slice", slice_of("doc_id")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "slice"), F.lit(blocks))), "placed")
    ahead = Window.partitionBy("shard").orderBy("block", "slice").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "block", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", "slice", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block", "slice").orderBy("doc_id")
    return placed.withColumn("place", F.row_number().over(within)).join(first, ["shard", "block", "slice"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("first") + F.col("place") - 1).cast("long").alias("slot"))
