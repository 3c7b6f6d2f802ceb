"""Congestion episodes: unbroken stretches of congested readings of a sensor.

Stretches are found per sensor and clock hour first, so that no task sorts a
sensor's whole history. Only a stretch that touches the edge of its hour can go
on in the next one; those few are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams.functions import readings as R
from citystreams.operators import lookups
from citystreams.plans.feeds import INTERURBAN, URBAN, FeedTables

CONGESTED_LEVELS = ("2", "3")
LONGEST_PAUSE_S = 300
BLOCK_S = 3600
SENSOR = ["feed", "codigo"]
MICROS = 1_000_000


def service_levels(tables: FeedTables) -> DataFrame:
    """Both traffic feeds' readings with their service level and intensity."""
    intensity = F.when(R.intensity_problem(F.col("intensidad")).isNull(), R.intensity_value(F.col("intensidad")))
    part = lambda records, feed: records.where(F.col("codigo").isNotNull()).select(
        F.lit(feed).alias("feed"), "codigo", "arrival_ts", "nivelServicio", intensity.alias("intensity"))
    return part(tables.urban_records, URBAN).unionByName(part(tables.interurban_records, INTERURBAN))


def _joined(pieces: DataFrame, group: list[str]) -> DataFrame:
    return pieces.groupBy(*SENSOR, *group).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *[F.sum(c).alias(c) for c in ("readings", "total", "valued")])


def congestion_episodes(levels: DataFrame, congested: tuple[str, ...] = CONGESTED_LEVELS,
                        pause_s: int = LONGEST_PAUSE_S) -> DataFrame:
    """Longest runs of congested readings with no other reading in between and
    at most ``pause_s`` from each to the next.

    ``levels`` has feed, codigo, arrival_ts, nivelServicio and intensity.
    Readings of one instant are congested if any of them is."""
    if not 0 < pause_s < BLOCK_S:
        raise ValueError(f"the longest pause must be below {BLOCK_S} seconds")
    pause = pause_s * MICROS
    instants = levels.groupBy(*SENSOR, F.unix_micros("arrival_ts").alias("at")).agg(
        F.max(F.coalesce(F.col("nivelServicio").isin(*congested), F.lit(False))).alias("jammed"),
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("intensity").cast("double")).alias("total"),
        F.count("intensity").alias("valued")).withColumn("block", F.floor(F.col("at") / (BLOCK_S * MICROS)))
    order = Window.partitionBy(*SENSOR, "block").orderBy("at")
    goes_on = F.col("jammed") & F.lag("jammed").over(order) & (F.col("at") - F.lag("at").over(order) <= pause)
    marked = instants.select(
        "*", F.lag("at").over(order).isNull().alias("opens"), F.lead("at").over(order).isNull().alias("closes"),
        F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1).alias("starts"))
    pieces = marked.withColumn("run", F.sum("starts").over(order)).where("jammed").groupBy(*SENSOR, "block", "run").agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), *[F.sum(c).alias(c) for c in ("readings", "total", "valued")],
        F.max("opens").alias("opens"), F.max("closes").alias("closes"))
    # At most two pieces an hour touch an edge of it.
    hours = Window.partitionBy(*SENSOR).orderBy("started")
    follows = F.col("opens") & F.lag("closes").over(hours) & (F.col("started") - F.lag("ended").over(hours) <= pause)
    edges = pieces.where("opens or closes").withColumn("new", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
    whole = _joined(edges.withColumn("episode", F.sum("new").over(hours)), ["episode"]).drop("episode")
    episodes = pieces.where("not (opens or closes)").select(*whole.columns).unionByName(whole)
    return episodes.select(
        *SENSOR, F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "readings",
        F.when(F.col("valued") > 0, F.col("total") / F.col("valued")).alias("mean_intensity"))


def located_episodes(tables: FeedTables) -> DataFrame:
    """Episodes of both traffic feeds with each sensor's name and position, and
    whether the catalogue has the sensor (``matched``)."""
    return lookups.attach_sensor(congestion_episodes(service_levels(tables)), tables.sensor_catalog_lines()).drop("gid")


def traffic_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when traffic jammed, sensor by sensor."""
    return located_episodes(FeedTables(spark, data_dir)).drop("matched")
