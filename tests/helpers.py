"""Shared test helpers: building tables and comparing result multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from citystreams import schemas


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return normal(value.asDict())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in df.collect())


def assert_same_rows(got: Counter, expected: Counter):
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")


def message_rows(values, start_ts: dt.datetime = dt.datetime(2024, 1, 1), seconds=None, partition=0):
    """Message-frame rows for made-up payloads: dicts are JSON-encoded, strings kept."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v, ensure_ascii=False, separators=(",", ":")) if isinstance(v, (dict, list)) else v
        offset = seconds[i] if seconds is not None else i
        rows.append((partition, i, text, start_ts + dt.timedelta(seconds=offset)))
    return rows


def messages(spark: SparkSession, values, **kw) -> DataFrame:
    return spark.createDataFrame(message_rows(values, **kw), schemas.MESSAGE)


def write_tables(spark: SparkSession, folder: str, topics: dict | None = None, lookups: dict | None = None):
    """Write a data folder: topic tables of made-up messages and lookup files."""
    topics = topics or {}
    lookups = lookups or {}
    for name in schemas.TOPICS:
        rows = topics.get(name, [])
        spark.createDataFrame(rows, schemas.MESSAGE).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in (schemas.URBAN_CATALOG, schemas.INTERURBAN_CATALOG, schemas.STATION_CATALOG, schemas.PROXIMITY):
        lines = [(i, json.dumps(x, ensure_ascii=False) if isinstance(x, dict) else x)
                 for i, x in enumerate(lookups.get(name, []))]
        spark.createDataFrame(lines, schemas.LOOKUP_LINE).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def counted(frame: DataFrame):
    """``frame``, and an accumulator of how many of its rows have been read."""
    seen = frame.sparkSession.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row
    return frame.sparkSession.createDataFrame(frame.rdd.map(count), frame.schema), seen
