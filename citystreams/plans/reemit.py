"""The post, bike and bus jobs: decode, check and re-emit.

These jobs keep no state: each accepted record gives one row, re-sent
messages repeat, and nothing is parsed beyond the record layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystreams import schemas
from citystreams.functions import decoders, posts
from citystreams.plans.feeds import FeedTables


def tweet_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post reduced to the eight-field post record."""
    messages = FeedTables(spark, data_dir).messages(schemas.POST_TOPIC)
    return posts.post_records(messages).select(*schemas.POST_OUTPUT_FIELDS)


def bike_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike-station snapshots that fit their schema, unchanged."""
    messages = FeedTables(spark, data_dir).messages(schemas.BIKE_TOPIC)
    return decoders.BIKE.records(messages).select(*schemas.BIKE_FIELDS)


def bus_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus-stop arrival messages that fit their nested schema, lists kept nested."""
    messages = FeedTables(spark, data_dir).messages(schemas.BUS_TOPIC)
    return decoders.BUS.records(messages).select(*schemas.BUS_FIELDS)


def decode_tweet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.decode_tweet(FeedTables(spark, data_dir).messages(schemas.POST_TOPIC))


def tweet_position_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.tweet_position(FeedTables(spark, data_dir).messages(schemas.POST_TOPIC))


def tweet_author_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.tweet_author(FeedTables(spark, data_dir).messages(schemas.POST_TOPIC))


def tweet_json_field_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.tweet_json_fields(FeedTables(spark, data_dir).messages(schemas.POST_TOPIC))
