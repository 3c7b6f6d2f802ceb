"""Strict field extraction from JSON text.

``from_json`` cannot tell a missing key from an explicit null.  Here each
message is parsed once into a VARIANT, and keys are read by path: a path that
is absent gives SQL NULL, while an explicit JSON null gives a variant null.
Everything stays in JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Digits beyond which a parsed integer would turn into floating point.
LONG_INTEGER = "[0-9]{39}"


def parsed_once(frame: DataFrame, value_col: str, keep: list[str], name: str = "_v") -> DataFrame:
    """``frame`` with the VARIANT of ``value_col`` as column ``name``, or NULL
    where the text is not exactly one valid JSON document.  Column ``_long`` is
    the text itself where it may hold an integer too long for a decimal.

    The parser ignores what follows a document, so the text is parsed as the
    first element of a list that the text's own hash closes; no text can hold
    its own hash and so imitate the end.

    Both the parse and that check come out of one-element generators.  A
    filter on fields read from the variant then stays above them, and each
    message is parsed and checked exactly once; plain projections would let the
    optimizer copy them into every expression that reads a field.
    """
    value = F.col(value_col)
    mark = F.hex(F.xxhash64(value))
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')))
    long = F.when(value.rlike(LONG_INTEGER), value)
    parsed = frame.select(*keep, F.explode(F.array(
        F.struct(listed.alias("list"), mark.alias("mark"), long.alias("long")))).alias("_parsed"))
    entries = F.col("_parsed.list")
    closed = ((F.try_variant_get(entries, "$[1]", "string") == F.col("_parsed.mark"))
              & F.variant_get(entries, "$[2]", "variant").isNull())
    return parsed.select(*keep, F.col("_parsed.long").alias("_long"), F.explode(F.array(
        F.when(closed, F.variant_get(entries, "$[0]", "variant")))).alias(name))


def node(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the path is absent."""
    return F.variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """True when the key exists, whether its value is null or not."""
    return node(v, path).isNotNull()


def text(v: Column, path: str) -> Column:
    """String value at ``path``: numbers and booleans become their text,
    an explicit null or an absent path gives NULL."""
    return F.try_variant_get(v, path, "string")


def scalar_text(v: Column, path: str) -> Column:
    """``text`` for a frame of ``parsed_once``, whose integers keep all their
    digits even where they are too long for a decimal."""
    source = F.col("_long")
    return F.when(source.isNotNull() & (F.schema_of_variant(node(v, path)) == "DOUBLE"),
                  F.get_json_object(source, path)).otherwise(text(v, path))


def plain_decimal(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, without an
    exponent wherever the number has at most 19 digits before the point."""
    short, size = value.cast("string"), F.abs(value)
    exact = F.when(size < 1, short.try_cast("decimal(38,30)").cast("string")).otherwise(
        short.try_cast("decimal(38,18)").cast("string"))
    return (F.when(~F.contains(short, F.lit("E")) | (size >= 1e19) | (size < 1e-12), short)
            .otherwise(F.regexp_replace(exact, r"(\.[0-9]+?)0+$", "$1")))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a cast that builds nothing)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_null_or_absent(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def is_number_or_null(x: Column) -> Column:
    """True when a present value is a JSON number or null."""
    kind = F.schema_of_variant(x)
    return (kind == "VOID") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") \
        | kind.startswith("DECIMAL")


def json_text(x: Column, default: str = "Unknown") -> Column:
    """Compact JSON text of a variant (strings keep their quotes), or the
    default when it is absent or null."""
    return F.when(is_null_or_absent(x), F.lit(default)).otherwise(F.to_json(x))


def first_missing(v: Column, keys: list[str], prefix: str = "$") -> Column:
    """Name of the first key of ``keys`` that the object lacks, else NULL."""
    return F.coalesce(*[F.when(~present(v, f"{prefix}.{k}"), F.lit(k)) for k in keys])


def all_entries_have(entries: Column, keys: list[str]) -> Column:
    """True when every element of an array<variant> holds all ``keys``."""
    return F.forall(entries, lambda e: reduce(lambda a, b: a & b,
                                              [present(e, f"$.{k}") for k in keys]))


def list_field(v: Column, key: str, element_ddl: str) -> tuple[Column, Column]:
    """A list of objects under ``key``.

    Returns ``(typed, problem)``: the typed list (empty when missing or null)
    and a rejection reason (NULL when the list is acceptable).  Every entry
    must hold each field of the element struct.
    """
    path = f"$.{key}"
    raw = node(v, path)
    entries = F.try_variant_get(v, path, "array<variant>")
    fields = [f.split(":")[0] for f in element_ddl[len("struct<"):-1].split(",")]
    typed = F.coalesce(F.try_variant_get(v, path, f"array<{element_ddl}>"),
                       F.array().cast(f"array<{element_ddl}>"))
    problem = (F.when(is_null_or_absent(raw), F.lit(None).cast("string"))
               .when(entries.isNull(), F.lit(f"{key} is not a list"))
               .when(~all_entries_have(entries, fields), F.lit(f"an entry of {key} lacks a key")))
    return typed, problem
