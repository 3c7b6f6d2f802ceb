"""Encoding and decoding with SentencePiece pair-merging models."""

from __future__ import annotations

import codecs
import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Stands for a blank inside pieces.
BLANK = "▁"
#: A word with the blanks before it; pieces never go on past its end.
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Words whose ids a worker remembers.
KNOWN_WORDS = 500_000
#: Symbols beyond which a single word is merged by a heap instead of in rounds.
LONG_WORD = 1024
NONE = np.iinfo(np.int64).max

codecs.register_error("one_mark_a_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a model file with byte fallback and no text normalisation,
    and which pairs of symbols merge into which piece.

    Symbols are piece ids; characters that occur only inside pieces have
    further ids above them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_file=path)
        self.size, self.end = library.get_piece_size(), library.eos_id()
        every = range(self.size)
        self.pieces = [library.id_to_piece(i) for i in every]
        self.byte_ids = [i for i in every if library.is_byte(i)]
        silent = {i for i in every if library.is_control(i)}
        special = silent | set(self.byte_ids) | {library.unk_id()}
        symbols = {self.pieces[i]: i for i in every if i not in special}
        normal = list(symbols.items())
        for piece, _ in normal:
            for char in piece:
                symbols.setdefault(char, len(self.pieces) + len(symbols))
        self.width = max(symbols.values()) + 1
        chars = sorted(c for c in symbols if len(c) == 1)
        self.chars = np.array([ord(c) for c in chars], np.int64)
        self.char_symbols = np.array([symbols[c] for c in chars], np.int64)
        # Equal scores rank equally: the leftmost of their pairs merges first.
        ranks = {s: r for r, s in enumerate(sorted({library.get_score(i) for _, i in normal}, reverse=True))}
        merges, beside = {}, set()
        for piece, number in normal:
            for cut in range(1, len(piece)):
                beside.add(symbols[piece[cut - 1]] * self.width + symbols[piece[cut]])
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = (ranks[library.get_score(number)], number)
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64).reshape(-1, 2).T
        self.beside = np.array(sorted(beside), np.int64)
        # What each id stands for in a decoded text.
        self.bytes = [b"" if i in silent else p.replace(BLANK, " ").encode() for i, p in enumerate(self.pieces)]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        self.bytes[library.unk_id()] = " ⁇ ".encode()
        self.silent = silent
        self.known: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair's merge, or NONE, and its place in the tables."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE), at

    def merge_long(self, symbols: list[int]) -> list[int]:
        """One very long word, its best pairs taken from a heap."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                a, b = symbols[i], symbols[after[i]]
                if found := self.merges.get(a * self.width + b):
                    heapq.heappush(heap, (found[0], i, a, b, found[1]))

        for i in range(len(symbols) - 1):
            offer(i)
        while heap:
            _, i, a, b, piece = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given with ascending word numbers,
        until no pair in any word remains.

        In each round every word merges its best pair, the leftmost of equals;
        then all words close the gaps, and finished words leave."""
        done = []
        rank, at = self.pair_ranks(symbols[:-1], symbols[1:])
        rank = np.append(np.where(word[:-1] == word[1:], rank, NONE), NONE)
        at = np.append(at, 0)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            if (best == NONE).any():
                over = np.repeat(best == NONE, sizes)
                done.append((word[over], symbols[over]))
                symbols, word, rank, at = symbols[~over], word[~over], rank[~over], at[~over]
                continue
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            symbols[hits] = self.merged[at[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            hits = hits - np.arange(len(hits))  # one symbol left before each later hit
            symbols, word, rank, at = symbols[kept], word[kept], rank[kept], at[kept]
            changed = np.concatenate([hits, np.maximum(hits - 1, 0)])
            following = np.minimum(changed + 1, len(symbols) - 1)
            new, place = self.pair_ranks(symbols[changed], symbols[following])
            inside = (following > changed) & (word[changed] == word[following])
            rank[changed], at[changed] = np.where(inside, new, NONE), place
        if not done:
            return word, symbols
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return word[order], symbols[order]

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        # Unknown characters stand as negative code points until the end.
        symbols = np.where(self.chars[at] == codes, self.char_symbols[at], -1 - codes)
        # No piece holds these neighbours, so no merge ever joins them.
        pair = symbols[:-1] * self.width + symbols[1:]
        near = np.minimum(np.searchsorted(self.beside, pair), len(self.beside) - 1)
        joined = (symbols[:-1] >= 0) & (symbols[1:] >= 0) & (self.beside[near] == pair) & (owner[:-1] == owner[1:])
        run = np.cumsum(np.append(0, ~joined))
        long = np.bincount(run) > LONG_WORD
        short = ~long[run]
        runs, merged = self.merge(symbols[short], run[short])
        extra = [(r, self.merge_long(symbols[run == r].tolist())) for r in np.flatnonzero(long).tolist()]
        if extra:
            runs = np.concatenate([runs, *[np.full(len(s), r) for r, s in extra]])
            merged = np.concatenate([merged, *[np.array(s, np.int64) for _, s in extra]])
            order = np.argsort(runs, kind="stable")
            runs, merged = runs[order], merged[order]
        owner = owner[np.searchsorted(run, runs)]  # the word that each run began in
        if (merged < 0).any() or (merged >= self.size).any():
            owner, merged = self.with_bytes(owner, merged)
        ends = np.searchsorted(owner, np.arange(1, len(words) + 1))
        packed, start = merged.astype("<i4").tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = packed[start:end]
            start = end

    def with_bytes(self, owner: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece spelt as byte pieces."""
        at = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        back = np.argsort(self.char_symbols)
        inner = self.chars[back[np.minimum(np.searchsorted(self.char_symbols[back], symbols[at]), len(back) - 1)]]
        codes = np.where(symbols[at] < 0, -1 - symbols[at], inner)
        sizes = np.ones(len(symbols), np.int64)
        sizes[at] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        spelt = np.zeros(len(symbols), bool)
        spelt[at] = True
        spelt, symbols = np.repeat(spelt, sizes), np.repeat(symbols, sizes)
        text = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        symbols[spelt] = np.array(self.byte_ids)[np.frombuffer(text, np.uint8)]
        return np.repeat(owner, sizes), symbols

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers, without an end."""
        split = [WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = list({w for words in split for w in words})
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; one leading blank of the first piece goes."""
        text = b"".join(map(self.bytes.__getitem__, ids))
        first = next((i for i in ids if i not in self.silent), None)
        if first is not None and self.pieces[first].startswith(BLANK):
            text = text[1:]
        return text.decode("utf-8", "one_mark_a_byte")


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model, with the words it knows, for all tasks of a worker process."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str, step: int = 256) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every document, with the model's
    end id last.

    Texts are encoded whole. A null or empty text is the end id alone; repeated
    rows are encoded as often as they occur; other columns are ignored. The
    model file is read on the executors, from the same path on each."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        end = np.array([model.end], "<i4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                ids = [own + end for own in model.encode(part.column("text").to_pylist())]
                offsets = np.cumsum([0] + [len(own) // 4 for own in ids]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, model_path: str, step: int = 256) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for. Bytes
    that are no valid text become U+FFFD; null ids give a null text."""
    schema = T.StructType([encoded.schema["doc_id"], encoded.schema["ids"], T.StructField("text", T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                texts = [None if ids is None else model.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select("doc_id", "ids").mapInArrow(decoded, schema)
