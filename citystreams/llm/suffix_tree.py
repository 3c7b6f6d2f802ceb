"""A language model of variable-length contexts: a probabilistic suffix tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citystreams.llm.storage import Scratch, shuffles_removed

#: Occurrences that a sequence needs to be kept, whatever the size of the corpus.
LEAST = 5
#: Words of the longest context.
DEPTH = 8
#: Decimal digits per token by which a context must tell more than its parent.
DIVERGENCE = 0.01
#: The most frequent entries are held in memory while texts are scored, at most
#: so many; all others are looked up in the stored tables.
CACHED = 1 << 20
#: Up to this length most sequences are rare, so they are counted by code alone
#: before the frequent ones are described.
STEPPED = 3
#: Longer sequences are counted so many lengths at a time.
TOGETHER = 3
#: Tokens for each part of the codes that are counted, and of those that are looked up.
COUNTED, LOOKED_UP = 1 << 20, 1 << 23
#: Bits of a filter, at most. A fuller filter lets more through, which costs time only.
BITS = 1 << 29
#: Training tokens for each file of a stored table. Tables of sequences are read
#: many times, so that many small files would cost more than their rows.
FILE_TOKENS = 1 << 20
#: Tokens that a task counts before it passes its counts on.
HELD = 4_000_000
#: Texts that are looked at together.
TEXTS = 500
END = np.uint64(0x5DEECE66D)
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Words are hashed as polynomials over these values of their bytes; A-Z count as a-z.
VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([byte]).lower()) for byte in range(256)], np.uint64)
FACTOR = 0xD6E8FEB86659FD93
#: Bytes whose prefix sums are held at a time.
PIECE = 1 << 16


def _powers(factor: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(PIECE - 1, factor % 2**64, np.uint64)], dtype=np.uint64)


POWERS, FAR_POWERS = _powers(FACTOR), _powers(pow(FACTOR, PIECE, 2**64))
INVERSES, FAR_INVERSES = _powers(pow(FACTOR, -1, 2**64)), _powers(pow(FACTOR, -PIECE, 2**64))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word, from the sums up to its start and its end."""
    before, after = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    carry = np.uint64(0)
    for piece, first in enumerate(range(0, len(data), PIECE)):
        own = VALUES[data[first:first + PIECE]]
        sums = np.cumsum(own * POWERS[:len(own)], dtype=np.uint64) * FAR_POWERS[piece] + carry
        for edges, out in ((starts, before), (ends, after)):
            low, high = np.searchsorted(edges, [first + 1, first + len(own) + 1])
            out[low:high] = sums[edges[low:high] - first - 1]
        carry = sums[-1]
    codes = (after - before) * INVERSES[starts % PIECE] * FAR_INVERSES[starts // PIECE]
    codes = (codes ^ (codes >> np.uint64(32))) * MIX
    return codes ^ (codes >> np.uint64(29))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by the end token, and
    the place where each text starts. A null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~SPACE[data]
    apart = np.zeros(len(data) + 1, bool)
    apart[bounds] = True
    starts = np.flatnonzero(inside & (apart[:-1] | ~np.r_[False, inside[:-1]][:len(inside)]))
    ends = np.flatnonzero(inside & (apart[1:] | ~np.r_[inside[1:], False][:len(inside)])) + 1
    closed = np.cumsum(np.diff(np.searchsorted(starts, bounds)) + 1) - 1
    found = np.full(int(closed[-1]) + 1, END, np.uint64)
    word = np.ones(len(found), bool)
    word[closed] = False
    found[word] = _word_hashes(data, starts, ends)
    return found, np.r_[0, closed[:-1] + 1]


def runs(found: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from one: the code of the run of tokens that ends at each
    place, and whether the run lies within one text."""
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    codes = found
    for length in range(longest):
        yield codes, place >= length
        codes = np.r_[np.uint64(0), (codes[:-1] ^ (codes[:-1] >> np.uint64(29))) * MIX][:len(found)] + found


def _order(codes: np.ndarray) -> np.ndarray:
    """Places of the codes, sorted by all leading bits that a place number leaves
    free. Sorting both as one number is far faster than an index sort."""
    low = np.uint64((1 << len(codes).bit_length()) - 1)
    return np.sort(codes & ~low | np.arange(len(codes), dtype=np.uint64)) & low


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be in the filter; those added always are."""
    at = codes & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(codes: DataFrame) -> np.ndarray:
    """A filter of the column ``code`` of a stored table, with 16 to 32 bits a row."""
    size = min(BITS, 1 << max(10, (16 * codes.count()).bit_length()))
    at = F.col("code").bitwiseAND(size - 1)
    table = codes.groupBy(F.shiftright(at, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


def _parts(codes: int, least: int, size: int) -> int:
    """Bits that number the parts of so many codes, of about ``size`` codes each."""
    return max(least, (codes // size).bit_length())


def _packed(ends: np.ndarray, columns: dict[str, np.ndarray], **fixed: int) -> pa.RecordBatch:
    """One row for each part that is not empty, with its values of each column as
    bytes: Spark moves some long rows far faster than a row for each code."""
    starts = np.r_[0, ends[:-1]]
    used = np.flatnonzero(ends > starts)
    offsets = np.r_[starts[used], ends[-1]].astype(np.int32)
    own = {name: pa.Array.from_buffers(pa.binary(), len(used), [
        None, pa.py_buffer(offsets * np.int32(values.itemsize)), pa.py_buffer(np.ascontiguousarray(values))]) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(used, pa.int64())} | {
        name: pa.array(np.full(len(used), value)) for name, value in fixed.items()} | own)


def _unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _ends(codes: np.ndarray, bits: int, below: int) -> np.ndarray:
    """Where each part of sorted codes ends; its number stands above the ``below`` last bits."""
    return np.r_[np.searchsorted(codes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(below)), len(codes)]


def _candidates(texts: pa.Array, lengths: range, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each length the sequences that may be frequent: their codes, and the codes
    of them without their last and without their first token. ``filters`` hold
    frequent sequences by length; a longer one may be frequent if all in it may."""
    found, starts = tokens(texts)
    shorter, alive = found, np.ones(len(found), bool)
    for length, (codes, whole) in enumerate(runs(found, starts, lengths[-1]), 1):
        if length >= min(filters):
            at = np.flatnonzero(whole & alive & np.r_[True, alive[:-1]][:len(alive)])
            if length in filters:
                at = at[_passes(filters[length], codes[at])]
            if length in lengths:
                yield length, [codes[at], shorter[at - 1], shorter[at]]
            alive = np.zeros(len(found), bool)
            alive[at] = True
        shorter = codes


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(first, TEXTS) for first in range(0, batch.num_rows, TEXTS))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``code`` and ``count`` of all words; tasks sum up their own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def summed() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], names=["code", "count"])

        for batch in _slices(batches):
            parts.append(tokens(batch.column("text"))[0])
            held += len(parts[-1])
            if held >= HELD:
                yield summed()
                parts, held = [], 0
        if held:
            yield summed()

    return docs.select("text").mapInArrow(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def _likely(docs: DataFrame, length: int, filters: dict[int, np.ndarray], bits: int) -> DataFrame:
    """The last 32 bits, as ``code``, of the codes of all frequent sequences of one
    length. Few others are among them: codes are compared by 32 + ``bits`` bits."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def packed() -> pa.RecordBatch:
            codes = np.sort(np.concatenate(parts) & np.uint64((1 << 32 + bits) - 1))
            # More than ``LEAST`` of one code tell nothing more.
            codes = codes[np.r_[np.ones(min(LEAST, len(codes)), bool), codes[LEAST:] != codes[:-LEAST]]]
            return _packed(_ends(codes, bits, 32), {"code": codes.astype(np.uint32)})

        for batch in _slices(batches):
            parts += [codes for _, (codes, *_) in _candidates(batch.column("text"), range(length, length + 1), shared.value)]
            held += len(parts[-1])
            if held >= HELD:
                yield packed()
                parts, held = [], 0
        if held:
            yield packed()

    def frequent(rows: pa.Table) -> pa.Table:
        codes = np.sort(_unpacked(rows, "code", np.uint32))
        return pa.table({"code": np.unique(codes[LEAST - 1:][codes[LEAST - 1:] == codes[:max(0, len(codes) - LEAST + 1)]]).astype(np.int64)})

    return docs.select("text").mapInArrow(count, "part long, code binary").groupBy("part").applyInArrow(frequent, "code long")


def _counted(docs: DataFrame, lengths: range, filters: dict[int, np.ndarray], bits: int) -> DataFrame:
    """``length``, ``code`` and ``count`` of the frequent sequences of some lengths, with
    the codes of them without their last token (``context``) and without their
    first (``shorter``); tasks sum up their own first."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    names = ["code", "context", "shorter"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {length: [] for length in lengths}, 0

        def packed() -> Iterator[pa.RecordBatch]:
            for length, own in parts.items():
                columns = list(zip(*own))
                codes = np.concatenate(columns[0])
                order = _order(codes)
                codes = codes[order]
                # Codes with equal leading bits may alternate; their rows add up later.
                edges = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
                values = {name: np.concatenate(column)[order[edges]] for name, column in zip(names, columns)}
                yield _packed(_ends(codes[edges], bits, 64 - bits), values | {
                    "count": np.diff(np.r_[edges, len(codes)]).astype(np.uint32)}, length=length)

        for batch in _slices(batches):
            for length, columns in _candidates(batch.column("text"), lengths, shared.value):
                parts[length].append(columns)
                held += len(columns[0])
            if held >= HELD:
                yield from packed()
                parts, held = {length: [] for length in lengths}, 0
        if held:
            yield from packed()

    def frequent(rows: pa.Table) -> pa.Table:
        columns = [_unpacked(rows, name, np.int64) for name in names]
        order = np.argsort(columns[0], kind="stable")
        codes = columns[0][order]
        edges = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        counts = np.add.reduceat(_unpacked(rows, "count", np.uint32)[order].astype(np.int64), edges)
        kept = order[edges[counts >= LEAST]]
        return pa.table({"length": np.full(len(kept), rows["length"][0].as_py()), **{
            name: column[kept] for name, column in zip(names, columns)}, "count": counts[counts >= LEAST]})

    packed = ", ".join(f"{name} binary" for name in [*names, "count"])
    return docs.select("text").mapInArrow(count, f"part long, length long, {packed}").groupBy("length", "part").applyInArrow(
        frequent, "length long, code long, context long, shorter long, count long")


@dataclass
class Tree:
    """``entries`` lists words and kept sequences by ``code``, with their count,
    whether the row stands for a word, and ``gain``: what each occurrence in a
    text adds to the text's log10 probability beyond its single tokens. A code
    may have several rows, whose gains add up. ``bits`` is a filter of all
    frequent sequences, ``telling`` of those with a gain, and ``longest`` the
    greatest length."""
    total: int
    distinct: int
    entries: DataFrame
    bits: np.ndarray
    telling: np.ndarray
    longest: int

    @property
    def unit(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def _diverging(rows: DataFrame) -> DataFrame:
    """The contexts whose next-token distribution tells more than their parent's:
    ``context``, ``seen`` and ``rest``, the change for all tokens not listed."""
    sums = rows.groupBy("context").agg(
        F.first("seen").alias("seen"), F.sum("count").alias("listed"), F.sum(F.pow(F.lit(10.0), "own")).alias("own"),
        F.sum(F.pow(F.lit(10.0), "parent")).alias("parent"), F.sum(F.col("count") * (F.col("own") - F.col("parent"))).alias("told"))
    rest = F.log10(F.greatest(1 - F.col("own"), 0.5 / F.col("seen")) / F.greatest(1 - F.col("parent"), F.lit(1e-9)))
    return sums.withColumn("rest", rest).where(
        F.col("told") + (F.col("seen") - F.col("listed")) * F.col("rest") >= DIVERGENCE * F.col("seen")).select("context", "seen", "rest")


def learn(docs: DataFrame) -> Tree:
    """Count the training texts' sequences and keep the contexts whose next-token
    distribution diverges from that of their parent, the context without its
    first word. A context that tells nothing new may still have longer ones that
    do, so all frequent sequences are looked at, one length at a time."""
    scratch = Scratch(docs.sparkSession)
    words = scratch.stored(_word_counts(docs), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    put = lambda rows, name: scratch.stored(rows.coalesce(1 + total // FILE_TOKENS), name)
    tree = Tree(total, distinct, words, np.zeros(16, np.uint64), np.zeros(16, np.uint64), 1)
    base = F.log10((F.col("count") + 0.5) / F.lit(tree.unit))
    row = lambda code, count, gain, word=0: (F.col(code).alias("code"), F.col(count).alias("count"), F.lit(word).alias("word"), gain.alias("gain"))
    parts = [words.select(*row("code", "count", F.lit(0.0), 1))]
    # The frequent sequences of the last length, with the log10 probability of their last token.
    known = put(words.where(F.col("count") >= LEAST).select("code", "count", base.alias("likelihood")), "frequent-words")
    frequent = []
    bits = _parts(total, 1, COUNTED)
    steps = [range(length, length + 1) for length in range(2, STEPPED + 1)]
    steps += [range(length, min(length + TOGETHER, DEPTH + 2)) for length in range(STEPPED + 1, DEPTH + 2, TOGETHER)]
    for lengths in steps:
        filters = {lengths[0] - 1: _filter(known)}
        if not filters[lengths[0] - 1].any():
            break
        if lengths[0] <= STEPPED:
            filters[lengths[0]] = _filter(put(_likely(docs, lengths[0], filters, bits), "likely"))
            scratch.remove("likely")
        counted = _counted(docs, lengths, filters, bits)
        if len(lengths) > 1:
            counted = put(counted, "sequences")
        for length in lengths:
            rows = put(
                counted.where(F.col("length") == length)
                .join(known.select(F.col("code").alias("shorter"), F.col("likelihood").alias("parent")), "shorter")
                .join(known.select(F.col("code").alias("context"), F.col("count").alias("seen")), "context")
                .select("code", "context", "count", "seen", "parent"), "continuations").withColumn(
                    "own", F.log10((F.col("count") - 0.5) / F.col("seen")))
            contexts = put(_diverging(rows), "contexts")
            known = put(rows.join(contexts.select("context", "rest"), "context", "left").select(
                "code", "count", F.when(F.col("rest").isNull(), F.col("parent")).otherwise(F.col("own")).alias("likelihood"),
                (F.col("own") - F.col("parent") - F.col("rest")).alias("gain")), "level")
            scratch.remove("continuations")
            # Each occurrence of a context adds ``rest``; a listed token after it makes up for that.
            parts += [contexts.select(*row("context", "seen", F.col("rest"))), known.where("gain is not null").select(*row("code", "count", F.col("gain")))]
            frequent.append(known.select("code"))
            tree.longest = length
        scratch.remove("sequences")
    tree.entries = put(reduce(DataFrame.unionByName, parts), "entries")
    if frequent:
        tree.bits, tree.telling = _filter(reduce(DataFrame.union, frequent)), _filter(tree.entries.where("word = 0"))
    scratch.remove("word-counts", "frequent-words", "contexts", "level")
    return tree


def _most_frequent(tree: Tree) -> tuple[int, pa.Table]:
    """The entries that are held in memory, one row a code, and their least count."""
    size = F.floor(F.log2("count") * 16)
    left, least = CACHED, 1 << 62
    for bucket, rows in sorted(tree.entries.groupBy(size).count().collect(), reverse=True):  # at most 1,008 sizes
        left -= rows
        if left < 0:
            break
        least = bucket
    held = tree.entries.where(size >= least).groupBy("code").agg(
        F.max("word").alias("word"), F.max("count").alias("count"), F.sum("gain").alias("gain"))
    return least, held.toArrow().sort_by("code")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each text under a model learned from the ``training`` texts.

    Words are split at white space after lower-casing A-Z; an end token closes
    every text. ``base_score`` is the smoothed single-token log10 probability.
    The suffix tree refines it: at each token the longest kept context gives the
    distribution of the next token, and tokens that the context does not list
    share what is left in proportion to their shorter context.

    Returns per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known,
    train_tokens, base_score, score. A null text is the end token alone. Without
    training texts every token is unknown. Repeated rows are scored alike."""
    with shuffles_removed(docs.sparkSession):
        tree = learn(training)
        least, held = _most_frequent(tree)
    words = held["word"].to_numpy() * held["count"].to_numpy()  # a word's count, 0 for sequences
    shared = docs.sparkSession.sparkContext.broadcast((
        tree.bits, tree.telling, held["code"].to_numpy(), words, held["gain"].to_numpy().astype(np.float32)))
    longest, unit = tree.longest, tree.unit
    bits = _parts(tree.total, 3, LOOKED_UP)
    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("row long, n_tokens long, n_known long, base double, gain double")])
    schema = T.StructType([*result, *T.StructType.fromDDL("part long, code binary, place binary")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and packed rows of the codes that are not in memory,
        each with the place of its text after ``row``."""
        frequent, telling, table, words, gains = shared.value
        values = words > 0, np.where(words > 0, np.log10((words + 0.5) / max(unit, 0.5)), 0), gains
        away, first, held_back = [], 0, 0

        def packed(doc_id: pa.DataType) -> pa.RecordBatch:
            codes, places = (np.concatenate(column) for column in zip(*away))
            order = _order(codes)
            found = _packed(_ends(codes[order], bits, 64 - bits), {"code": codes[order], "place": places[order]}, row=first)
            kinds = [doc_id, *[pa.int64()] * 3, *[pa.float64()] * 2]
            return pa.RecordBatch.from_pydict({
                name: found.column(name) if name in found.schema.names else pa.nulls(len(found), kind)
                for name, kind in zip(schema.names, [*kinds, None, None, None])})

        for batch in _slices(batches):
            ids = batch.column("row").to_numpy()
            if away and (held_back >= HELD or ids[-1] - first >= 1 << 16):
                yield packed(batch.column("doc_id").type)
                away, held_back = [], 0
            if not away:
                first = int(ids[0])
            found, starts = tokens(batch.column("text"))
            at = np.arange(len(found))
            places, codes = [], []
            # A sequence is frequent only if it is so without its first token, too.
            for length, (own, whole) in enumerate(runs(found, starts, longest), 1):
                if length > 1:
                    at = at[whole[at]]
                    at = at[_passes(frequent, own[at])]
                kept = at[_passes(telling, own[at])] if length > 1 else at
                places.append(kept)
                codes.append(own[kept])
            text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(found)]))[np.concatenate(places)]
            codes = np.concatenate(codes)
            order, at = _order(codes), np.zeros(len(codes), np.int64)
            ordered = codes[order].view(np.int64)
            edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            at[order] = np.repeat(np.minimum(np.searchsorted(table, ordered[edges]), max(0, len(table) - 1)), np.diff(np.r_[edges, len(codes)]))
            held = table[at] == codes.view(np.int64) if len(table) else np.zeros(len(codes), bool)
            known, base, gain = (np.bincount(text[held], v[at[held]], len(starts)).astype(float) for v in values)
            away.append((codes[~held], (ids - first).astype(np.uint16)[text[~held]]))
            held_back += len(away[-1][0])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "row": ids, "n_tokens": np.diff(np.r_[starts, len(found)]),
                "n_known": known.astype(np.int64), "base": base, "gain": gain,
                "part": ids % (1 << bits), "code": pa.nulls(len(ids), pa.binary()), "place": pa.nulls(len(ids), pa.binary())})
        if held_back:
            yield packed(batch.column("doc_id").type)

    def look_up(rows: pa.Table, entries: pa.Table) -> pa.Table:
        """The rows of texts as they are, and what the packed codes add to theirs."""
        packed = pc.is_valid(rows["code"])
        found = [rows.filter(pc.invert(packed)).select(result.names)]
        order = np.argsort(entries["code"].to_numpy(), kind="stable")
        table, word, count, gain = (entries[name].to_numpy()[order] for name in ("code", "word", "count", "gain"))
        if len(table):
            edges = np.flatnonzero(np.r_[True, table[1:] != table[:-1]])
            table = table[edges]
            values = [np.add.reduceat(v, edges) for v in (word, np.where(word == 1, np.log10((count + 0.5) / unit), 0), gain)]
            for row in rows.filter(packed).select(["row", "code", "place"]).to_pylist():
                codes, places = np.frombuffer(row["code"], np.int64), np.frombuffer(row["place"], np.uint16)
                at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
                hit = table[at] == codes
                at, places = at[hit], places[hit]
                texts = np.flatnonzero(np.bincount(places))
                known, base, gain = (np.bincount(places, v[at])[texts] for v in values)
                found.append(pa.table({
                    "doc_id": pa.nulls(len(texts), found[0].schema.field("doc_id").type), "row": row["row"] + texts,
                    "n_tokens": np.zeros(len(texts), np.int64), "n_known": known.astype(np.int64), "base": base, "gain": gain}))
        return pa.concat_tables([t.cast(found[0].schema) for t in found])

    # What is too rare to be held in memory is looked up in the stored tables.
    others = tree.entries.where(F.floor(F.log2("count") * 16) < least).withColumn("part", F.shiftrightunsigned("code", 64 - bits))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(score, schema)
    sums = rows.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(look_up, result).groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), *(F.sum(name).alias(name) for name in result.names[2:]))
    base = F.col("base") + (F.col("n_tokens") - F.col("n_known")) * float(np.log10(0.5 / tree.unit))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"))
