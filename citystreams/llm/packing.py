"""Documents packed into fixed-length training sequences."""

from __future__ import annotations

import array
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE = 2048
#: UTF-8 bytes of text that one packing group holds on average.
GROUP_BYTES = 4_000_000
#: Distinct words whose token ids a worker remembers.
KNOWN_WORDS = 600_000
#: A full stop or comma after a plain letter or digit ends the word there.
WORD_END = re.compile(rb"(?<=[a-z0-9])([.,])(?=\s|\Z)")
#: Stands between words that are encoded together; it has a token of its own.
MARK = "\x01"
#: Lower-case letters before this one have a single form and are never split
#: from each other, so words of them need no preparation.
PLAIN_BELOW = "\u0250"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    same = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = (b for b in range(256) if b not in same)
    return {b: chr(b) for b in same} | {b: chr(256 + i) for i, b in enumerate(moved)}


class WordTokens:
    """Token ids of texts, word by word, for lower-casing tokenizers that never
    join text across white space or letters with punctuation. Ids are
    little-endian unsigned 32-bit."""

    def __init__(self, path: str, end_id: int):
        # Each worker has one core: threads of the library would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end_id], "<u4").tobytes()
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}
        self.characters = byte_characters()

    def ids(self, text: str) -> bytes:
        raw = text.encode()
        if b"<|" not in raw:  # special tokens are spelt in one case only
            raw = WORD_END.sub(rb" \1", raw.lower())
        words = raw.split()
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words)) + self.end

    def learn(self, words: list[bytes]) -> None:
        """Encode new words: those of plain letters by the model alone, which
        leaves out the tokenizer's own preparation, and the others by all of it."""
        merge, others = self.tokenizer.model.tokenize, []
        for word in words:
            text = word.decode()
            if text.isalpha() and text == text.lower() and max(text) < PLAIN_BELOW:
                spelt = text if text.isascii() else word.decode("latin-1").translate(self.characters)
                self.known[word] = array.array("I", [t.id for t in merge(spelt)]).tobytes()
            else:
                others.append(word)
        if others:
            self.learn_together(others)

    def learn_together(self, words: list[bytes]) -> None:
        """Encode words in one string, and cut its ids at the marks."""
        text = f" {MARK} ".join([w.decode() for w in words])
        if text.count(MARK) >= len(words) or len(self.mark) != 1:  # a word holds the mark itself
            found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found))
            return
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids + self.mark, "<u4")
        ends, packed, start = 4 * np.flatnonzero(ids == self.mark[0]), ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = packed[start:end]
            start = end + 4


@functools.lru_cache(maxsize=1)
def _word_tokens(path: str, end_id: int) -> WordTokens:
    """One tokenizer for all tasks of a worker process."""
    return WordTokens(path, end_id)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise every document, add ``end_id`` and cut it at each ``sequence``
    tokens: doc_id, start, length, doc_tokens, ids (binary, 4 bytes an id)."""
    doc_id = docs.schema["doc_id"]
    schema = T.StructType([
        doc_id, T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_path, end_id)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                at, start, total, ids = [], [], [], []
                for row, text in enumerate(part.column("text")):
                    own = tokens.ids(text.as_py() or "")
                    for cut in range(0, len(own), 4 * sequence):
                        at.append(row)
                        start.append(cut // 4)
                        total.append(len(own) // 4)
                        ids.append(own[cut:cut + 4 * sequence])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()),
                     pa.array(ids, pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(tokenise, schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: the longest first, each into the first bin
    with room. A tournament tree of the bins' free room finds that bin."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence: int = SEQUENCE,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Place every token of every document in a sequence of ``sequence`` tokens.

    Documents (doc_id, text; other columns are ignored) are tokenised and cut
    into pieces of at most a sequence. Pieces are dealt at random into groups
    of bounded size, and each group packs its own by first-fit decreasing, so
    that only its last sequences stay part empty.

    Returns the pieces with their ``ids``, ``sequence_id`` and ``offset``. A
    null or empty text is a piece of the end token alone; repeated rows are
    packed as often as they occur; an empty table gives no pieces."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // group_bytes
    pieces = token_pieces(docs, tokenizer_path, end_id, sequence).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    schema = T.StructType([f for f in pieces.schema if f.name != "group"] + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), sequence)
        ids = bins * groups + group.column("group")[0].as_py()
        return group.drop_columns(["group"]).append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(offsets))

    return pieces.groupBy("group").applyInArrow(pack, schema)
