"""Vectors compressed to one codebook index for each of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citystreams.llm.grouping import with_group_summary
from citystreams.llm.storage import stored

PARTS = 16
#: Entries of a codebook; their candidate masks are 64-bit words.
ENTRIES = 64
ROUNDS = 2
#: Components are stored as floor(SCALE * x), kept within +-LARGEST so that
#: squared distances and sums stay exact in 64 bits.
SCALE, LARGEST = 256, 1 << 26
#: Rows that one step of numpy work takes.
STEP = 8192


class NearestEntry:
    """Exact nearest entry of one codebook, found by intersecting bitmasks.

    Per dimension the entries' coordinates are sorted, and ``masks[i]`` has a
    bit for each of the first i entries in that order. A range of coordinates
    is then the difference of two masks, and the entries inside a box are the
    AND of one such mask per dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.masks = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])

    def distance(self, points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return ((points - self.entries[chosen]) ** 2).sum(axis=1)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry; of equally
        near ones the lowest index."""
        dimensions, last = range(points.shape[1]), len(self.entries) - 1
        # The entry next to the point in some dimension bounds the nearest one's
        # distance; the box of that radius holds every entry at least as near.
        radius = None
        for d in dimensions:
            beside = self.order[np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), last), d]
            found = self.distance(points, beside)
            radius = found if radius is None else np.minimum(radius, found)
        radius = np.sqrt(radius).astype(np.int64) + 1
        inside = np.full(len(points), ~np.uint64(0))
        for d in dimensions:
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius)
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            inside &= self.masks[high, d] ^ self.masks[low, d]
        best = np.zeros(len(points), np.int64)
        nearest = np.full(len(points), np.iinfo(np.int64).max)
        rows = np.arange(len(points))
        while len(rows):  # the lowest remaining candidate of every point at once
            left = inside[rows]
            entry = np.bitwise_count(~left & (left - np.uint64(1))).astype(np.int64)
            found = self.distance(points[rows], entry)
            closer = found < nearest[rows]
            nearest[rows[closer]], best[rows[closer]] = found[closer], entry[closer]
            inside[rows] = left & (left - np.uint64(1))
            rows = rows[inside[rows] != 0]
        return best, nearest


def whole_components(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers: rows x PARTS x width, shorter ones padded with
    zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    flat = np.clip(flat, -LARGEST, LARGEST).astype(np.int64)
    points = np.zeros((len(vectors), PARTS * width), np.int64)
    points[np.arange(PARTS * width) < lengths[:, None]] = flat
    return points.reshape(len(vectors), PARTS, width)


def _codes(points: np.ndarray, finders: list[NearestEntry]) -> tuple[np.ndarray, np.ndarray]:
    found = [finder.find(points[:, part]) for part, finder in enumerate(finders)]
    return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks (PARTS x entries x width) after one round: every entry
    moves to the floored mean of the parts nearest to it."""
    width = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(c) for c in codebooks]
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                points = whole_components(batch.column(0).slice(first, STEP), width)
                codes, _ = _codes(points, finders)
                for part in range(PARTS):
                    np.add.at(total[part], codes[:, part], points[:, part])
                    count[part] += np.bincount(codes[:, part], minlength=count.shape[1])
        cell = np.flatnonzero(count)
        at = np.repeat(cell, width) * width + np.tile(np.arange(width), len(cell))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(total.reshape(-1)[at]), pa.array(np.repeat(count.reshape(-1)[cell], width))],
            names=["at", "total", "rows"])

    cells = vectors.mapInArrow(sums, "at long, total long, rows long").groupBy("at").agg(
        F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    moved = codebooks.copy().reshape(-1)
    for cell in cells.collect():  # at most one row per number in the codebooks
        moved[cell["at"]] = cell["total"] // cell["rows"]
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             rounds: int = ROUNDS) -> DataFrame:
    """Code of every vector, learnt from all of them.

    Vectors are cut into PARTS equal parts. Each part position has a codebook of
    at most ENTRIES entries, which starts as that part of the vectors with the
    smallest ids and is refined ``rounds`` times over the whole table.

    Returns the id, ``code`` (indexes as two hex digits each), ``error`` (squared
    distance between the vector's whole components and its entries),
    ``label_error`` (the errors of its label added up; null is a label too) and
    ``codebooks_sha256``. Rows without a vector, or with a null or non-finite
    component, are left out. Repeated rows are coded as often as they occur.
    Vectors shorter than the longest are padded with zeros. An empty table gives
    no rows; other columns are ignored."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(F.col(label_col).cast("string"), F.lit("")).alias("label"),
        F.col(label_col).isNull().alias("unlabelled")).where(F.col("vector").isNotNull() & finite)
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    first = kept.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).collect()
    seeds = whole_components(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), width)
    codebooks = seeds.transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        codebooks = refined(kept.select("vector"), codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    schema = T.StructType([f for f in kept.schema if f.name != "vector"] + [
        T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(c) for c in codebooks]
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                codes, errors = _codes(whole_components(part.column("vector"), width), finders)
                packed = codes.astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), part.column("unlabelled"),
                     pa.array([packed[i:i + 2 * PARTS] for i in range(0, len(packed), 2 * PARTS)], pa.string()),
                     pa.array(errors, pa.int64())], names=schema.names)

    rows = stored(kept.mapInArrow(coded, schema), "vector-codes")
    summed = with_group_summary(rows, ["label", "unlabelled"], "id", weight="error")
    return summed.select(F.col("id").alias(id_col), "code", "error", F.col("group_weight").alias("label_error"),
                         F.lit(digest).alias("codebooks_sha256"))
