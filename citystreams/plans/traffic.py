"""Traffic enrichment: every urban and interurban reading with its sensor's
catalogue name and position, in one common schema.

Both feeds are unioned first and looked up with one join against both
catalogues (keyed by feed and code), so the readings cross the network at most
once; with small catalogues the join is a broadcast and nothing is shuffled
but the record dedup.  Intensities are passed through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import decoders
from citystreams.operators import lookups
from citystreams.plans.feeds import INTERURBAN, URBAN, FeedTables

# Element type codes of the two feeds in the common schema.
URBAN_TYPE = "495"
INTERURBAN_TYPE = "494"


def enrich_traffic(readings: DataFrame, catalog_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed-tagged readings to the common output schema.

    ``readings`` has ``feed``, ``codigo``, ``timestamp``, ``intensidad``,
    ``carga``, ``error`` and ``velocidad``; ``catalog_rows`` is the scanned
    catalogues with their ``catalog`` tag.  ``keep`` names input columns to
    carry along.
    """
    matched = lookups.attach_sensor(readings, catalog_rows)
    urban = F.col("feed") == URBAN
    return matched.select(
        *(keep or []),
        F.col("gid").alias("idelem"),
        F.col("codigo").alias("identif"),
        "nombre",
        F.col("timestamp").alias("fechaHora"),
        F.when(urban, F.lit(URBAN_TYPE)).otherwise(F.lit(INTERURBAN_TYPE)).alias("tipo_elem"),
        "intensidad", "carga",
        F.when(urban, F.lit("-1")).otherwise(F.col("velocidad")).alias("vmed"),
        "error", "Xcoord", "Ycoord",
    )


def project_urban(urban: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    readings = urban.select(F.lit(URBAN).alias("feed"), "codigo", "timestamp", "intensidad",
                            "carga", "error", F.lit(None).cast("string").alias("velocidad"))
    return enrich_traffic(readings, catalog_rows)


def project_interurban(interurban: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    readings = interurban.select(F.lit(INTERURBAN).alias("feed"), "codigo", "timestamp",
                                 "intensidad", "carga", "error", "velocidad")
    return enrich_traffic(readings, catalog_rows)


def traffic_rejects(tables: FeedTables) -> DataFrame:
    return tables.rejects(decoders.URBAN).unionByName(tables.rejects(decoders.INTERURBAN))


# --- queries over a data folder ------------------------------------------

def traffic_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of both traffic topics (the TRAFFIC job's output)."""
    tables = FeedTables(spark, data_dir)
    return enrich_traffic(tables.traffic_records(), tables.sensor_catalog_lines())


def project_urban_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = FeedTables(spark, data_dir)
    return project_urban(tables.urban_records, tables.sensor_catalog_lines())


def project_interurban_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = FeedTables(spark, data_dir)
    return project_interurban(tables.interurban_records, tables.sensor_catalog_lines())


def sensor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue match of every distinct (feed, codigo) that sends readings."""
    tables = FeedTables(spark, data_dir)
    return lookups.lookup_sensor(tables.traffic_records(), tables.sensor_catalog_lines())


def sensor_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that send readings but have no line in their feed's catalogue,
    with how many readings each sent."""
    tables = FeedTables(spark, data_dir)
    counts = tables.traffic_records().groupBy("feed", "codigo").agg(
        F.count(F.lit(1)).alias("readings"))
    matched = lookups.attach_sensor(counts, tables.sensor_catalog_lines())
    return matched.where(~F.col("matched")).select("feed", "codigo", "readings")
