"""Record-level views of a data folder: message frames, decoded feeds,
lookup scans, quarantined rejects and JSON encodings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import decoders, encode, posts
from citystreams.plans import air, traffic
from citystreams.plans.feeds import INTERURBAN, URBAN, FeedTables
from citystreams.sources import catalogs

FEED_DECODERS = {
    schemas.URBAN_TOPIC: decoders.URBAN,
    schemas.INTERURBAN_TOPIC: decoders.INTERURBAN,
    schemas.AIR_TOPIC: decoders.AIR,
    schemas.BIKE_TOPIC: decoders.BIKE,
    schemas.BUS_TOPIC: decoders.BUS,
}


def message_frame(spark: SparkSession, data_dir: str, topic: str = schemas.URBAN_TOPIC) -> DataFrame:
    """One topic as the message frame: one row per broker record."""
    if topic not in schemas.TOPICS:
        raise ValueError(f"unknown topic {topic!r}")
    return FeedTables(spark, data_dir).messages(topic)


def decoded(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return FEED_DECODERS[topic].decode(FeedTables(spark, data_dir).messages(topic))


def decode_urban_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, schemas.URBAN_TOPIC)


def decode_interurban_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, schemas.INTERURBAN_TOPIC)


def decode_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, schemas.AIR_TOPIC)


def decode_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, schemas.BIKE_TOPIC)


def decode_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir, schemas.BUS_TOPIC)


def feed_rejects(tables: FeedTables, topic: str) -> DataFrame:
    messages = tables.messages(topic)
    if topic == schemas.POST_TOPIC:
        return posts.post_rejects(messages)
    return FEED_DECODERS[topic].rejects(messages)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the six topics that its decoder refuses."""
    tables = FeedTables(spark, data_dir)
    return reduce(DataFrame.unionByName, [feed_rejects(tables, t) for t in schemas.TOPICS])


def scan_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).station_lines()


def scan_sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).sensor_catalog_lines()


def scan_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).proximity_lines()


def lookup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused lines of the four lookup files, with ordinal and reason."""
    t = FeedTables(spark, data_dir)
    parts = [
        catalogs.line_rejects(catalogs.checked_sensor_catalog(t.lines(schemas.URBAN_CATALOG), URBAN),
                              schemas.URBAN_CATALOG),
        catalogs.line_rejects(catalogs.checked_sensor_catalog(t.lines(schemas.INTERURBAN_CATALOG),
                                                              INTERURBAN), schemas.INTERURBAN_CATALOG),
        catalogs.line_rejects(catalogs.checked_station_catalog(t.lines(schemas.STATION_CATALOG)),
                              schemas.STATION_CATALOG),
        catalogs.line_rejects(catalogs.checked_proximity(t.lines(schemas.PROXIMITY)), schemas.PROXIMITY),
    ]
    return reduce(DataFrame.unionByName, parts)


def encode_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON lines of both enrichment jobs' rows, tagged traffic or air."""
    t = encode.encode(traffic.traffic_enrichment_job(spark, data_dir), schemas.TRAFFIC_OUTPUT_FIELDS)
    a = encode.encode(air.air_quality_enrichment_job(spark, data_dir), schemas.AIR_OUTPUT_FIELDS)
    return (t.select(F.lit("traffic").alias("kind"), "value")
            .unionByName(a.select(F.lit("air").alias("kind"), "value")))


def encode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded record of the six feeds re-encoded as compact JSON."""
    tables = FeedTables(spark, data_dir)
    parts = []
    for topic, decoder in FEED_DECODERS.items():
        rows = decoder.decode(tables.messages(topic))
        parts.append(encode.encode(rows, decoder.fields).select(F.lit(topic).alias("feed"), "value"))
    tweets = posts.decode_tweet(tables.messages(schemas.POST_TOPIC))
    parts.append(encode.encode(tweets, schemas.POST_OUTPUT_FIELDS)
                 .select(F.lit(schemas.POST_TOPIC).alias("feed"), "value"))
    return reduce(DataFrame.unionByName, parts)


