"""Ranked word search that scans the documents for all queries at once."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP = 10
#: UTF-8 bytes of query text whose words one scan looks for.
QUERY_BYTES = 4_000_000
#: Documents whose scores are held at once.
STEP = 256
#: Bytes other than ASCII letters, digits and those of non-ASCII characters
#: separate terms; A-Z are lower-cased.
_LETTERS = string.ascii_letters + string.digits
TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b) in _LETTERS else b if b >= 128 else 32 for b in range(256))


def plain_terms(text: str | None) -> bytes:
    """The text's UTF-8 bytes with terms lower-cased and a blank for every
    character between them."""
    return (text or "").encode().translate(TERM_BYTES)


class TermScan:
    """Counts a fixed list of terms in texts.

    Each term is sought with a blank on either side, so that it is found as a
    whole term only; neighbours share a blank. Bytes stand as single characters
    in the automaton."""

    def __init__(self, terms: list[bytes]):
        self.terms = terms
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text in all, and the listed ones found: number of the
        text, number of the term, occurrences."""
        plain = [plain_terms(t) for t in texts]
        ends = np.cumsum([len(p) + 1 for p in plain])
        joined = b" " + b" ".join(plain) + b" "
        used = np.frombuffer(joined, np.uint8) != 32
        starts = np.flatnonzero(used[1:] & ~used[:-1])
        lengths = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(texts))
        found = list(self.automaton.iter(joined.decode("latin-1"))) if self.terms else []
        # A match ends on the blank after its term.
        last, term = (np.fromiter(x, np.int64, len(found)) for x in (zip(*found) if found else ((), ())))
        text = np.searchsorted(ends, last - 2, side="right")
        pairs, times = np.unique(text * len(self.terms) + term, return_counts=True)
        return lengths, *np.divmod(pairs, max(1, len(self.terms))), times


def term_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms in all, and the documents of each term."""
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, holders, filled, total = TermScan(terms), np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                lengths, _, term, _ = scan.count(batch.column(0).slice(first, STEP).to_pylist())
                holders += np.bincount(term, minlength=len(terms))
                filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [filled, total]))], names=["term", "n"])

    # One row per term of the bounded query block comes back.
    sums = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(statistics, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(t, 0) for t in range(len(terms))], np.int64)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int):
    """The ``top`` highest scores of each item, equal ones by ascending id."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.searchsorted(item, item)
    kept = np.arange(len(item)) - first < top
    return item[kept], score[kept], doc[kept]


def _search_block(docs: DataFrame, items: list, item_type: T.StructField, top: int) -> DataFrame:
    """The best documents of a bounded block of items."""
    wanted = [plain_terms(r["text"]).split() for r in items]
    terms = sorted({t for own in wanted for t in own})
    numbers = {t: i for i, t in enumerate(terms)}
    # Items of each term, one entry per (term, item) with the term's repeats.
    uses = np.array([(numbers[t], i) for i, own in enumerate(wanted) for t in own], np.int64).reshape(-1, 2)
    pairs, repeats = np.unique(uses[:, 0] * len(items) + uses[:, 1], return_counts=True)
    of_term, user = np.divmod(pairs, max(1, len(items)))
    begin = np.searchsorted(of_term, np.arange(len(terms) + 1))
    filled, total, holders = term_statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    doc_id = docs.schema["doc_id"]
    schema = T.StructType([item_type, doc_id, T.StructField("score", T.LongType())])
    null_id = np.iinfo(np.int64).min

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = TermScan(terms)
        ids = pa.array([r["item_id"] for r in items])
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(items), np.int64)  # what a new score must reach
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                part = batch.slice(first, STEP)
                doc = part.column("doc_id").cast(pa.int64()).fill_null(null_id).to_numpy()
                lengths, text, term, times = scan.count(part.column("text").to_pylist())
                long = 25 + (75 * lengths.astype(np.int64) * filled) // max(1, total)
                gain = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * long[text]))
                # Every found term adds to all items that use it.
                users = begin[term + 1] - begin[term]
                entry = np.repeat(begin[term] - np.cumsum(users) + users, users) + np.arange(users.sum())
                scores = np.zeros(len(doc) * len(items), np.int64)
                np.add.at(scores, np.repeat(text, users) * len(items) + user[entry], np.repeat(gain, users) * repeats[entry])
                scores = scores.reshape(len(doc), len(items))
                at, item = np.nonzero(scores >= least)
                best = _best(*(np.concatenate(x) for x in zip(best, (item, scores[at, item], doc[at]))), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(items)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        found = pa.array(best[2], pa.int64(), mask=best[2] == null_id)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(best[0])), found, pa.array(best[1])], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents that match each item's words best.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. A document's score adds up, over the item's terms and their
    repeats, the term's rarity times its saturated count, lower for documents
    longer than the average. All arithmetic but the logarithm is in integers, so
    that scores are the same on every run.

    ``docs`` has whole-number ``doc_id`` and ``text``; ``items`` has ``item_id``
    and ``text``; other columns are ignored. Returns item_id, rank, doc_id and
    score, for scores above 0. Equal scores rank by ascending doc_id, nulls
    first. A repeated document ranks as often as it occurs. Equal item rows count once;
    differing texts of one item_id are one query. Null texts have no terms, and
    empty tables give no rows.

    Items are dealt into blocks of about QUERY_BYTES of text. Only one block's
    terms are sent to the executors at a time, and each block scans the
    documents twice: for the terms' statistics and for the scores."""
    queries = items.select("item_id", "text").distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        rows = _search_block(docs, own, items.schema["item_id"], top)
        found = rows if found is None else found.unionByName(rows)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
