"""Access to one data folder of replayed topics and lookup files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import decoders
from citystreams.sources import catalogs, topics

URBAN = "urban"
INTERURBAN = "interurban"


class FeedTables:
    """Message frames and parsed lookups of a folder of ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str, proximity_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.proximity_dir = proximity_dir or data_dir

    def messages(self, topic: str) -> DataFrame:
        return topics.read_topic_table(self.spark, self.data_dir, topic)

    def checked(self, decoder: decoders.FeedDecoder) -> DataFrame:
        """Every record of the decoder's feed with its fields or a reason."""
        return decoder.checked(self.messages(decoder.feed))

    def records(self, decoder: decoders.FeedDecoder) -> DataFrame:
        return decoder.accepted(self.checked(decoder))

    def rejects(self, decoder: decoders.FeedDecoder) -> DataFrame:
        return decoder.refused(self.checked(decoder))

    def lines(self, table: str) -> DataFrame:
        return catalogs.read_lookup_table(self.spark, self.data_dir, table)

    def sensor_catalog_lines(self) -> DataFrame:
        return catalogs.scan_sensor_catalog(self.lines(schemas.URBAN_CATALOG), URBAN).unionByName(
            catalogs.scan_sensor_catalog(self.lines(schemas.INTERURBAN_CATALOG), INTERURBAN))

    def station_lines(self) -> DataFrame:
        return catalogs.scan_station_catalog(self.lines(schemas.STATION_CATALOG))

    def proximity_lines(self) -> DataFrame:
        """Station-to-sensor lists, from another folder where one is given."""
        if self.proximity_dir == self.data_dir:
            return catalogs.scan_proximity(self.lines(schemas.PROXIMITY))
        return catalogs.scan_proximity(catalogs.read_lookup_table(self.spark, self.proximity_dir, schemas.PROXIMITY))

    @cached_property
    def urban_records(self) -> DataFrame:
        return self.records(decoders.URBAN)

    @cached_property
    def interurban_records(self) -> DataFrame:
        return self.records(decoders.INTERURBAN)

    def traffic_records(self) -> DataFrame:
        """Both traffic feeds, tagged with ``feed``, in one shape."""
        return traffic_records(self.urban_records, self.interurban_records)


def traffic_records(urban: DataFrame, interurban: DataFrame) -> DataFrame:
    """Union of decoded urban and interurban readings with their feed tag.

    Urban readings have no speed; ``velocidad`` is NULL for them.
    """
    shared = ["kafka_partition", "kafka_offset", "codigo", "intensidad", "carga", "error",
              "timestamp", "arrival_ts"]
    u = urban.select(F.lit(URBAN).alias("feed"), *shared,
                     F.lit(None).cast("string").alias("velocidad"))
    i = interurban.select(F.lit(INTERURBAN).alias("feed"), *shared, "velocidad")
    return u.unionByName(i)
