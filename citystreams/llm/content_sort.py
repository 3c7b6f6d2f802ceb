"""Exact duplicates by sorting the corpus on its normalised content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystreams.llm.grouping import slice_of
from citystreams.llm.storage import stored
from citystreams.llm.text import ascii_lower

#: Characters of a text that the splitters compare before its hash.
SPLITTER_CHARS = 32


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Find equal texts and choose the row of each that stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Sampled splitters range-partition the corpus by content (its
    first characters, then a hash), an external sort puts equal texts next to
    each other, and neighbours are compared in full. A run of equal texts is
    dealt over a bounded number of slices first, so that it never lies in one
    task; the slices' keepers then meet by the SHA-256 of the text.

    Returns one row per input row: the id, ``keep_id`` (the ``smallest`` or
    ``largest`` id of the equal texts, null if all their ids are null),
    ``group_size``, ``kept`` and ``text_sha256``. Of rows that repeat one id
    and text, all are kept alike, as they cannot be told apart. An empty table
    gives an empty result; other columns are ignored."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    content = docs.select(
        F.col(id_column).alias("id"), ascii_lower(F.coalesce(F.col(text_column), F.lit(""))).alias("body")
    ).select("id", "body", F.substring("body", 1, SPLITTER_CHARS).alias("head"),
             F.xxhash64("body").alias("hash"), slice_of("id").alias("slice"))
    run = Window.partitionBy("head", "hash", "slice", "body")
    rows = stored(
        content.repartitionByRange("head", "hash", "slice").select(
            "id", "slice", pick("id").over(run).alias("run_pick"), F.count(F.lit(1)).over(run).alias("run_rows"),
            F.sha2("body", 256).alias("text_sha256")),
        "content-runs")
    group = Window.partitionBy("text_sha256")
    runs = rows.groupBy("text_sha256", "slice").agg(
        F.first("run_pick").alias("run_pick"), F.first("run_rows").alias("run_rows")
    ).select("text_sha256", "slice", pick("run_pick").over(group).alias("keep_id"),
             F.sum("run_rows").over(group).alias("group_size"))
    return rows.join(runs, ["text_sha256", "slice"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
