"""Benchmark passages in training text, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystreams.llm.storage import stored
from citystreams.llm.text import ascii_lower

#: Everything but digits, lower-case a-z and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that a shared passage has at least; a shorter item is one passage.
SPAN = 10
#: Words of a k-gram.
GRAM = 4


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _over_runs(rows: DataFrame, column: str, length: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each element by the combination of ``length`` elements from it
    on, doubling the combined length at each step."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        later = F.slice(column, F.lit(1 + step), F.greatest(F.size(column) - step, F.lit(0)))
        rows = rows.withColumn(column, F.zip_with(column, later, combine))
        covered += step
    return rows.withColumn(column, F.slice(column, F.lit(1), F.greatest(F.size(column) - (length - 1), F.lit(0))))


def _hashes(rows: DataFrame, name: str, length: int, span: int) -> DataFrame:
    """Add a hash, told apart by ``span``, for each run of ``length`` words."""
    rows = rows.withColumn(name, F.transform("words", lambda word: F.xxhash64(word, F.lit(span))))
    return _over_runs(rows, name, length, lambda a, b: F.xxhash64(a, b))


def _fingerprints(rows: DataFrame, name: str, span: int) -> DataFrame:
    """Add the smallest k-gram hash of each window of ``span`` words. Equal
    windows have equal smallest hashes, so two texts that share ``span`` words
    in a row share a fingerprint."""
    gram = min(GRAM, span)
    rows = _over_runs(_hashes(rows, name, gram, span), name, span - gram + 1, lambda a, b: F.least(a, b))
    return rows.withColumn(name, F.array_distinct(name))


def shared_passages(docs: DataFrame, items: DataFrame, span: int = SPAN) -> tuple[DataFrame, DataFrame]:
    """Every passage of ``span`` words that a document shares with an item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Fingerprints of
    both sides are joined; documents with a common one are then compared
    window by window, which extends a hit to the whole shared passage. Items
    of fewer words count as one passage of their own length, and those without
    words never match.

    Returns (document rows with ``doc_id`` and ``n_words``; matches with
    ``doc_id``, ``item_id``, ``start`` and ``length`` in words). A null text
    has no words. Rows that repeat a doc_id count as one document with the
    matches of all."""
    passages = stored(
        items.select("item_id", words_of(F.col("text")).alias("words"))
        .withColumn("span", F.least(F.size("words"), F.lit(span))), "items")
    # At most ``span`` values; an empty item table runs through the same plan.
    spans = sorted({row.span for row in passages.select("span").distinct().collect()} - {0}) or [span]
    texts = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    split = texts.select("row", "doc_id", words_of(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    # Outer explodes: an inner one adds a filter that repeats the hashing.
    prints, windows = None, None
    for length in spans:
        own = passages.where(F.col("span") == length)
        found = _fingerprints(own, "prints", length).select(F.explode_outer("prints").alias("print"))
        prints = found if prints is None else prints.union(found)
        found = _hashes(own, "windows", length, length).select("item_id", F.explode_outer("windows").alias("window"))
        windows = found if windows is None else windows.union(found)
    prints = stored(prints.distinct(), "item-prints")
    windows = stored(windows.distinct(), "item-windows")

    dealt = split
    for length in spans:
        dealt = _fingerprints(dealt, f"prints_{length}", length)
    # n_words stands before the explode, which would copy whole word lists else.
    seen = dealt.select("row", "doc_id", "n_words", F.explode_outer(
        F.concat(*(f"prints_{length}" for length in spans))).alias("print"))
    marked = stored(
        seen.join(prints.withColumn("hit", F.lit(True)), "print", "left")
        .groupBy("row", "doc_id", "n_words").agg(F.max("hit").alias("hit")), "document-prints")

    suspects = marked.where("hit").select("doc_id").distinct()
    words = docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi").select(
        "doc_id", words_of(F.col("text")).alias("words"))
    matches = None
    for length in spans:
        found = _hashes(words, "windows", length, length).select(
            "doc_id", F.posexplode_outer("windows").alias("start", "window")).join(windows, "window").select(
            "doc_id", "item_id", "start", F.lit(length).alias("length"))
        matches = found if matches is None else matches.union(found)
    return marked.select("doc_id", F.col("n_words").cast("long").alias("n_words")), matches.distinct()


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """For each document the words inside shared passages and the items.

    Returns per row of ``docs``: doc_id, n_words, n_hit, n_items, items (ids as
    strings, sorted), contaminated. A document without a match, or with a null
    id, has n_hit 0 and no items; empty tables give no rows or no hits."""
    rows, matches = shared_passages(docs, items, span)
    matches = stored(matches, "passages")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = matches.select("doc_id", "start", "length").distinct().select(
        "doc_id", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))).alias("new")
    ).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    items_of = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(covered.join(items_of, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"), names.alias("items"),
        (n_hit > 0).alias("contaminated"))
