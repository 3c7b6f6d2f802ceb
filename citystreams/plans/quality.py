"""Feed quality reports: re-sent messages, station coverage and sensor gaps.

Producers re-send some messages (the same text at a new offset, usually within
a minute and a half); the enrichment jobs count each copy, so the enriched
outputs repeat rows.  ``resend_report`` lists every message text that arrived
at more than one offset, per feed, with how many records carried it and over
what time span.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.plans import air
from citystreams.plans.feeds import FeedTables


def resent_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Texts carried by more than one record of one topic.

    Grouping is by the text itself (hash aggregate with map-side combine); a
    text is one message, so no group grows beyond its copies.
    """
    return (messages.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .where(F.col("records") > 1)
            .select(F.lit(feed).alias("feed"), "value", "records", "first_arrival", "last_arrival",
                    ((F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 1_000_000.0)
                    .alias("span_seconds")))


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent message texts of all six topics (records counted once each)."""
    tables = FeedTables(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [resent_messages(tables.messages(t), t) for t in schemas.TOPICS])


def station_coverage(mapped_intensities: DataFrame, station_means: DataFrame,
                     valid_air: DataFrame) -> DataFrame:
    """Per station and hour: sensors heard, readings, traffic windows, air messages.

    Tells a station whose nearby sensors are quiet (few readings) from one
    whose sensors report but whose air messages find no mean.  Each part is
    aggregated on its own (distinct sensors are counted from a partial
    aggregate per sensor), then the three small results are joined.
    """
    hour = lambda c: F.date_trunc("hour", F.col(c)).alias("hour")
    sensors = (mapped_intensities
               .groupBy("estacion", hour("arrival_ts"), "feed", "codigo").agg(F.count(F.lit(1)).alias("_r"))
               .groupBy("estacion", "hour")
               .agg(F.count(F.lit(1)).alias("sensors_heard"), F.sum("_r").alias("readings")))
    windows = (station_means.groupBy("estacion", hour("window_end"))
               .agg(F.count(F.lit(1)).alias("traffic_windows")))
    messages = (valid_air.groupBy(F.col("estacion"), hour("arrival_ts"))
                .agg(F.count(F.lit(1)).alias("air_messages")))
    joined = sensors.join(windows, ["estacion", "hour"], "full").join(messages, ["estacion", "hour"], "full")
    return joined.select(
        "estacion", "hour",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("sensors_heard", "readings", "traffic_windows", "air_messages")])


def station_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of every air station by traffic sensors and air messages, per hour."""
    job = air.AirJob(FeedTables(spark, data_dir))
    mapped = air.mapped_intensities(job.intensities(), job.tables.proximity_lines(), job.band)
    valid = air.checked_air(job.air_records()).where(F.col("reason").isNull())
    return station_coverage(mapped, job.station_means(), valid)


def silent_periods(readings: DataFrame, longer_than_s: int = air.WINDOW_S, block_s: int = 3600) -> DataFrame:
    """Periods without an accepted reading longer than ``longer_than_s``.

    Per (feed, codigo): the seconds with a reading are deduplicated (partial
    aggregation, so a busy sensor is one row per second).  Gaps inside a time
    block come from ``lag`` over the block's seconds; gaps that cross a block
    boundary from each block's first and last second, one row per key and
    block.  No group holds more than one block of seconds.
    """
    keys = ["feed", "codigo"]
    seconds = (readings.select(*keys, (F.unix_micros("arrival_ts") / 1_000_000).cast("bigint").alias("_s"))
               .withColumn("_blk", F.floor(F.col("_s") / block_s).cast("bigint"))
               .distinct())
    inside = Window.partitionBy(*keys, "_blk").orderBy("_s")
    gaps_inside = (seconds.select(*keys, F.lag("_s").over(inside).alias("_from"), F.col("_s").alias("_to"))
                   .where(F.col("_from").isNotNull()))
    edges = seconds.groupBy(*keys, "_blk").agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    gaps_across = (edges.select(*keys, F.lag("_last").over(across).alias("_from"), F.col("_first").alias("_to"))
                   .where(F.col("_from").isNotNull()))
    gaps = gaps_inside.unionByName(gaps_across).where(F.col("_to") - F.col("_from") > longer_than_s)
    return gaps.select(*keys, F.timestamp_seconds("_from").alias("last_reading"),
                       F.timestamp_seconds("_to").alias("next_reading"),
                       (F.col("_to") - F.col("_from")).alias("silent_seconds"))


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traffic sensor, the periods longer than one window without an
    accepted reading, where its sliding means stop."""
    job = air.AirJob(FeedTables(spark, data_dir))
    return silent_periods(job.intensities())
