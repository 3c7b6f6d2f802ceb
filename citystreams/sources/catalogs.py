"""Scans of the lookup files: sensor catalogues, station catalogue, proximity.

A lookup file is kept line by line as (``ordinal``, ``line``); file order is
ascending ``ordinal`` and matters, since lookups take the first matching line.
Blank lines (white space only) are skipped.  Each scan returns a ``checked``
frame with a ``reason`` column; accepted rows and rejects filter it.

The files grow with the feeds (more sensors and stations), so they are read
as ordinary DataFrames and never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import json_fields as J
from citystreams.sources.topics import table_path

BLANK = r"^\s*$"


def read_lookup_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(
        F.col("ordinal").cast("bigint").alias("ordinal"), F.col("line").cast("string").alias("line"))


def read_lookup_text(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines file as (ordinal, line), numbering lines in file order.

    ``wholetext`` keeps a file in one task so the numbering is exact; use it
    for files that fit one task, and the table form otherwise.
    """
    whole = spark.read.text(path, wholetext=True)
    return (whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("ordinal", "line"))
            .select(F.col("ordinal").cast("bigint"), "line"))


def _parsed(lines: DataFrame) -> DataFrame:
    return J.parsed_once(lines.where(~F.coalesce(F.col("line"), F.lit("")).rlike(BLANK)),
                         "line", ["ordinal", "line"])


def _base_reason(v: Column, required: list[str]) -> Column:
    missing = J.first_missing(v, required)
    return (F.when(v.isNull(), F.lit("not valid JSON"))
            .when(~J.is_object(v), F.lit("not a JSON object"))
            .when(missing.isNotNull(), F.concat(F.lit("missing key "), missing)))


def checked_sensor_catalog(lines: DataFrame, catalog: str) -> DataFrame:
    parsed = _parsed(lines)
    v = F.col("_v")
    fields = schemas.SENSOR_CATALOG_FIELDS
    return parsed.select(
        F.lit(catalog).alias("catalog"), "ordinal", "line",
        _base_reason(v, fields).alias("reason"),
        *[J.text(v, f"$.{f}").alias(f) for f in fields])


def scan_sensor_catalog(lines: DataFrame, catalog: str) -> DataFrame:
    """Sensor catalogue lines as typed rows: catalog, ordinal and seven fields."""
    return (checked_sensor_catalog(lines, catalog).where(F.col("reason").isNull())
            .select("catalog", "ordinal", *schemas.SENSOR_CATALOG_FIELDS))


def checked_station_catalog(lines: DataFrame) -> DataFrame:
    parsed = _parsed(lines)
    v = F.col("_v")
    ddl = "struct<" + ",".join(f"{n}:string" for n in schemas.POLLUTANT_FIELDS) + ">"
    pollutants, problem = J.list_field(v, "contaminantes", ddl)
    reason = _base_reason(v, schemas.STATION_CATALOG_FIELDS).otherwise(problem)
    return parsed.select(
        "ordinal", "line", reason.alias("reason"),
        *[J.text(v, f"$.{f}").alias(f) for f in schemas.STATION_CATALOG_FIELDS],
        pollutants.alias("contaminantes"))


def scan_station_catalog(lines: DataFrame) -> DataFrame:
    """Station catalogue lines: ordinal, numero (code), estacion (name),
    position and the ordered pollutant list."""
    return (checked_station_catalog(lines).where(F.col("reason").isNull())
            .select("ordinal", *schemas.STATION_CATALOG_FIELDS, "contaminantes"))


def checked_proximity(lines: DataFrame) -> DataFrame:
    parsed = _parsed(lines)
    v = F.col("_v")
    distancia = J.node(v, "$.distancia")
    bands, problems = [], []
    for band in schemas.PROXIMITY_BANDS:
        path = f"$.distancia.{band}"
        raw = J.node(v, path)
        typed = F.try_variant_get(v, path, "array<string>")
        bands.append(F.coalesce(typed, F.array().cast("array<string>")).alias(band))
        problems.append(F.when(~J.is_null_or_absent(raw) & typed.isNull(),
                               F.lit(f"{band} is not a list")))
    reason = (_base_reason(v, ["estacion"])
              .when(~J.is_null_or_absent(distancia)
                    & F.try_variant_get(v, "$.distancia", "struct<>").isNull(),
                    F.lit("distancia is not an object"))
              .otherwise(F.coalesce(*problems)))
    return parsed.select("ordinal", "line", reason.alias("reason"),
                         J.text(v, "$.estacion").alias("estacion"),
                         F.struct(*bands).alias("distancia"))


def scan_proximity(lines: DataFrame) -> DataFrame:
    """Station-to-sensor lists in four distance bands, codes exactly as written."""
    return (checked_proximity(lines).where(F.col("reason").isNull())
            .select("ordinal", "estacion", "distancia"))


def line_rejects(checked: DataFrame, table: str) -> DataFrame:
    """Refused lookup lines with their ordinal and reason."""
    return (checked.where(F.col("reason").isNotNull())
            .select(F.lit(table).alias("table"), "ordinal", "line", "reason"))
