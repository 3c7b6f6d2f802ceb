"""Credentials in text, judged by how widely each value is copied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystreams.llm.storage import stored

#: Kind, pattern, group that holds the value, least characters of the value.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Values without a telling name: long, and mixing letters and digits.
BARE = ("bare", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20)
#: A value that so many owners hold is a copied example, not a live secret.
EXAMPLE_OWNERS = 3


def candidate_spans(docs: DataFrame, id_column: str, owner_column: str, text_column: str) -> DataFrame:
    """Each credential-like span: row, id, owner, kind, rank, start, end, value_hash.

    Patterns match leftmost and without overlap, each kind by itself; matches
    with a shorter value than the kind asks for are dropped afterwards. Starts
    and ends count characters (code points), the end exclusive."""
    kinds = (*KINDS, BARE)
    text = F.col("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(owner_column).cast("string").alias("owner"), F.col(text_column).alias("text"))
    hit = rows.where(reduce(lambda a, b: a | b, (text.rlike(pattern) for _, pattern, _, _ in kinds)))
    # The pieces between the matches give the matches' places.
    found = hit.select("row", "id", "owner", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(least).alias("least"),
                 F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                 F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                 F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"))
        for rank, (kind, pattern, group, least) in enumerate(kinds)))).alias("k"))
    each = found.select("row", "id", "owner", "k.kind", "k.rank", "k.least",
                        F.posexplode(F.arrays_zip("k.match", "k.value", "k.gap")).alias("at", "m"))
    each = each.where(F.col("m.match").isNotNull()).select(
        "row", "id", "owner", "kind", "rank", "least", "at", F.col("m.gap").alias("gap"),
        F.char_length("m.match").alias("length"), F.char_length("m.value").alias("value_length"),
        F.sha2("m.value", 256).alias("value_hash"))
    so_far = Window.partitionBy("row", "rank").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return each.withColumn("end", end).where(F.col("value_length") >= F.col("least")).select(
        "row", "id", "owner", "kind", "rank", (F.col("end") - F.col("length")).alias("start"), "end", "value_hash")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", owner_column: str = "source",
                 text_column: str = "text", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Find credentials and tell owners' own from widely copied examples.

    A document counts as a repository and its source as the owner. Each value
    is hashed and summed over the corpus by owner, then over owners. Named
    kinds (``assign``, ``access``, ``hex``) are always reported; a ``bare``
    value only if fewer than ``example_owners`` owners hold it and no named
    span overlaps it.

    Returns per row its id and ``spans``, an array of (start, rank, kind, end,
    value_hash, owners, repositories, live), sorted by start and then kind;
    ``live`` marks values of fewer than ``example_owners`` owners. A null or
    clean text has no spans; a null owner counts as one owner of that name.
    Rows that repeat an id have the spans of each text at each of them only
    once when the texts are equal, else of all."""
    spans = stored(candidate_spans(docs, id_column, owner_column, text_column), "secret-spans")
    owned = spans.groupBy("value_hash", F.coalesce("owner", F.lit("")).alias("owner"), "id").agg(F.lit(1).alias("one"))
    by_owner = owned.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    values = stored(by_owner.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")), "secret-values")
    judged = spans.join(values, "value_hash").withColumn("live", F.col("owners") < example_owners)
    # A bare span that begins inside or reaches into a named one is dropped.
    by_start = Window.partitionBy("row").orderBy("start", "rank")
    named = F.col("kind") != BARE[0]
    reach = F.max(F.when(named, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(named, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (
        F.coalesce(following, F.col("end")) >= F.col("end"))
    kept = judged.withColumn("clear", clear).where(named | (F.col("live") & F.col("clear")))
    per_doc = kept.groupBy("id").agg(F.array_sort(F.collect_set(F.struct(
        "start", "rank", "kind", "end", "value_hash", "owners", "repositories", "live"))).alias("spans"))
    empty = F.array().cast(per_doc.schema["spans"].dataType)
    return docs.select(F.col(id_column).alias("id")).join(per_doc, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("spans", empty).alias("spans"))
