"""Near duplicates: an exact Jaccard join on word shingles.

The documents' shingle incidence is a sparse matrix. Its columns are cut into
blocks by hash to count how many of a document's shingles occur elsewhere;
documents below the least overlap that their size allows drop out. What is left
is multiplied with its transpose in blocks of documents that may be similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citystreams.llm.components import components
from citystreams.llm.grouping import with_group_summary
from citystreams.llm.storage import stored

WORDS = 5
#: Per cent of the union that two similar documents share.
PERCENT = 75
#: Shingles that a column block holds on average, and that a task gathers.
BLOCK = 2_000_000
#: Documents and shingles in one side of a product.
SIDE_DOCS, SIDE_SHINGLES = 256, 1_000_000
#: Documents whose ids are broadcast at most; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(each):
        return each
    size = min(words, len(each))
    runs = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ each[i:len(each) - size + 1 + i]) * _FACTOR
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType()),
                           T.StructField("key", T.LongType()), T.StructField("check", T.LongType())])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                own = shingles(text.as_py(), words)
                rows.append((len(own), xxhash.xxh3_64_intdigest(own), xxhash.xxh3_64_intdigest(own, 1)))
            n, key, check = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n, key, check))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def _column_blocks(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """Rows of packed incidences, one for each block of columns and batch."""

    def pack(keys: list[int], sets: list[np.ndarray], turn: int) -> pa.RecordBatch:
        own, first = np.unique(np.array(keys, np.int64), return_index=True)
        sets = [sets[i] for i in first]
        sizes = np.array([len(s) for s in sets], np.int64)
        columns, rows = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
        order = np.argsort(columns)
        columns, rows = columns[order], rows[order]
        new = np.r_[True, columns[1:] != columns[:-1]]
        common = ~(new & np.r_[new[1:], True])  # held by several documents here
        local = np.bincount(rows[common], minlength=len(sets))
        # Common columns travel once, marked by a row number past the last.
        rows[common] = len(sets)
        columns, rows = columns[~common | new], rows[~common | new]
        parts, out = dict(_slices(columns, bits)), []
        mine = turn % (1 << bits)  # the block whose row carries the sums of this batch
        for block in sorted({mine, *parts}):
            part = parts.get(block, slice(0, 0))
            out.append((block, own.tobytes(), sizes.tobytes() if block == mine else b"", local.tobytes() if block == mine else b"",
                        rows[part].tobytes(), columns[part].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] + [pa.binary()] * 5)],
            names=["block", "keys", "sizes", "local", "rows", "columns"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, held, turn = [], [], 0, 0
        for batch in batches:
            for text in batch.column("text"):
                own = shingles(text.as_py(), words)
                if len(own):
                    keys.append(np.uint64(xxhash.xxh3_64_intdigest(own)).astype(np.int64))
                    sets.append(own)
                    held += len(own)
                if held >= BLOCK // 2:
                    yield pack(keys, sets, turn + keys[0] % 1024)
                    keys, sets, held, turn = [], [], 0, turn + 1
        if keys:
            yield pack(keys, sets, turn + keys[0] % 1024)

    return docs.select("text").mapInArrow(
        blocks, "block long, keys binary, sizes binary, local binary, rows binary, columns binary")


def _slices(ordered: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted 64-bit hashes that have equal leading bits."""
    first = (ordered >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(ordered), np.int64)
    starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]]) if len(first) else []
    for start, end in zip(starts, [*starts[1:], len(first)]):
        yield int(first[start]), slice(start, end)


def _shared_in_block(block: pa.Table, bits: int) -> pa.Table:
    """How many of each set's shingles in this block other sets hold too,
    packed into one row for each bucket of sets."""
    keys, columns, owners, shared, sizes = [], [], [], [], []
    first = 0
    for row in block.to_pylist():
        own = np.frombuffer(row["keys"], np.int64)
        rows = np.frombuffer(row["rows"], np.uint32).astype(np.int64)
        columns.append(np.frombuffer(row["columns"], np.uint32))
        owners.append(np.where(rows == len(own), -1, rows + first))
        keys.append(own)
        none = np.zeros(len(own), np.int64)
        shared.append(np.frombuffer(row["local"], np.int64) if row["local"] else none)
        sizes.append(np.frombuffer(row["sizes"], np.int64) if row["sizes"] else none)
        first += len(own)
    keys, columns, owners = np.concatenate(keys), np.concatenate(columns), np.concatenate(owners)
    shared, sizes = np.concatenate(shared), np.concatenate(sizes)
    if len(columns):
        order = np.argsort(columns, kind="stable")
        columns, owners = columns[order], owners[order]
        starts = np.flatnonzero(np.r_[True, columns[1:] != columns[:-1]])
        key = np.where(owners < 0, 0, keys[owners])
        several = np.minimum.reduceat(key, starts) != np.maximum.reduceat(key, starts)
        several |= np.minimum.reduceat(owners, starts) < 0
        several = np.repeat(several, np.diff(np.r_[starts, len(columns)]))
        shared = shared + np.bincount(owners[several & (owners >= 0)], minlength=len(keys))
    told = (shared > 0) | (sizes > 0)
    sets, at = np.unique(keys[told].view(np.uint64), return_inverse=True)
    shared = np.bincount(at, shared[told], len(sets)).astype(np.int64)
    sizes = np.bincount(at, sizes[told], len(sets)).astype(np.int64)
    rows = [{"bucket": bucket, "keys": sets[part].tobytes(), "shared": shared[part].tobytes(), "sizes": sizes[part].tobytes()}
            for bucket, part in _slices(sets, bits)]
    return pa.Table.from_pylist(rows, pa.schema(
        [("bucket", pa.int64()), ("keys", pa.binary()), ("shared", pa.binary()), ("sizes", pa.binary())]))


def _live_sets(bucket: pa.Table, percent: int) -> pa.Table:
    """The sets that share enough of their shingles to have a partner."""
    keys, shared, sizes = (np.frombuffer(b"".join(bucket.column(name).to_pylist()), np.int64) for name in ("keys", "shared", "sizes"))
    keys, at = np.unique(keys, return_inverse=True)
    return pa.table({"key": keys[100 * np.bincount(at, shared) >= percent * np.bincount(at, sizes)]})


def _links(percent: int):
    """Multiplies one block of documents with its transpose."""

    def multiply(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_pylist()
        sets = [np.unique(s.values.to_numpy()) for s in block.column("shingles")]
        sizes = np.array([len(s) for s in sets], np.int64)
        _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        several = counts[columns] > 1
        rank = np.cumsum(counts > 1) - 1
        rows, columns = rows[several], rank[columns[several]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        overlap = np.zeros((len(sets), len(sets)), np.float64)
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
            low, high = np.searchsorted(columns, [first, first + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[rows[low:high], columns[low:high] - first] = 1
            overlap += part @ part.T
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
        np.fill_diagonal(linked, True)
        label = np.arange(len(sets))
        while True:
            least = np.where(linked, label[None, :], len(sets)).min(1)
            if (least == label).all():
                break
            label = least
        at = np.flatnonzero(label != np.arange(len(sets)))
        kind = block.schema.field("doc_id").type
        return pa.table({"a": pa.array([ids[i] for i in at], kind), "b": pa.array([ids[label[i]] for i in at], kind)})

    return multiply


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity.

    Two documents are linked when their shared shingles make up ``percent`` of
    the union; a group is all documents reachable by links. No pair is missed:
    documents of equal sets are handled as one, a bound on the overlap removes
    the ones that cannot be linked, and each pair of the rest that shares one of
    its rarest shingles is counted in full.

    Returns per row: doc_id, ``n_shingles`` and ``component_id``, the smallest
    doc_id of its group. A document without words has no shingles and is a
    group of its own, as is one without an id; rows that repeat a doc_id are
    grouped by any of their texts. Other columns are ignored."""
    profiles = stored(_profiles(docs, words), "shingle-profiles")
    members = stored(with_group_summary(profiles.where("n > 0 and doc_id is not null"), ["key", "check"], "doc_id").select(
        "doc_id", "n", "key", F.col("group_pick").alias("head")), "shingle-classes")
    total = profiles.agg(F.sum("n")).first()[0] or 0
    bits = min(31, (total // BLOCK).bit_length())
    shared = _column_blocks(docs, words, bits).groupBy("block").applyInArrow(
        lambda block: _shared_in_block(block, bits), "bucket long, keys binary, shared binary, sizes binary")
    live = shared.groupBy("bucket").applyInArrow(lambda bucket: _live_sets(bucket, percent), "key long")
    heads = stored(members.where("doc_id = head").join(live, "key").select("doc_id", "n").distinct(), "shingle-live")
    ids = heads.select("doc_id").distinct()
    if heads.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = [shingles(text.as_py(), words).view(np.int64) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], names=schema.names)

    sets = stored(docs.select("doc_id", "text").join(ids, "doc_id").mapInArrow(sets_of, schema), "shingle-sets")

    # Of each set, the rarest shingles, so many that two linked sets share one.
    entries = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = stored(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "shingle-counts")
    doc = Window.partitionBy("doc_id")
    least = F.ceil(F.col("n") * percent / 100)
    rare = stored(entries.join(counts, "shingle").select(
        "doc_id", "n", "shingle", F.row_number().over(doc.orderBy("held", "shingle")).alias("place"),
        F.count(F.lit(1)).over(doc).alias("common")).where(F.col("place") <= F.col("common") - least + 1).select(
        "doc_id", "n", "shingle"), "shingle-rare")
    pairs = stored(with_group_summary(rare, ["shingle"], "doc_id").select(
        F.col("group_pick").alias("lead"), "doc_id", "n").distinct(), "shingle-pairs")

    # Documents with a common lead are compared, in products of bounded size.
    dealt = with_group_summary(pairs, ["lead"], "doc_id", weight="n").where("group_rows > 1")
    parts = F.greatest(F.ceil(F.col("group_rows") / SIDE_DOCS), F.ceil(F.col("group_weight") / SIDE_SHINGLES)).cast("int")
    dealt = dealt.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    tasks = dealt.select("lead", "doc_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "lead", "doc_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    edge = T.StructType([T.StructField("a", schema["doc_id"].dataType), T.StructField("b", schema["doc_id"].dataType)])
    links = tasks.join(sets, "doc_id").groupBy("lead", "low", "high").applyInArrow(
        _links(percent), edge)
    groups = stored(components(links), "shingle-groups")
    found = members.select("doc_id", "head").join(groups.withColumnRenamed("node", "head"), "head", "left").select(
        "doc_id", F.coalesce("component", "head").alias("component_id")).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"))
    return profiles.select("doc_id", F.col("n").alias("n_shingles")).join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
