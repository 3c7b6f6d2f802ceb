"""The message frame every job starts from.

A topic is read either live from Kafka, or as a replay: a table of broker
records with ``kafka_partition``, ``kafka_offset``, ``arrival_ts`` and
``value``.  Both give the same frame: one row per record, with the payload text
untouched and the broker timestamp as ``arrival_ts``, the time that windows use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "value", "arrival_ts"]
RECORD_KEY = ["kafka_partition", "kafka_offset"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a replayed topic or a lookup file inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_message_frame(raw: DataFrame) -> DataFrame:
    """Project a replay table onto the message columns with their types.

    ``arrival_ts`` becomes a session-zone ``timestamp`` so that event-time
    watermarks accept it.
    """
    return raw.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("arrival_ts").cast("timestamp").alias("arrival_ts"),
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record.

    A replay can hold a record twice (an overlapping re-read); such rows are
    equal in every column, so a DISTINCT over the four columns keeps exactly
    one row per (partition, offset).  It runs as a hash aggregate with
    map-side dedup, and the shuffle is spread by the record key, uniform
    whatever the payload skew.  Streaming input uses the stream readers in
    ``citystreams.streaming`` instead, which bound their state.
    """
    return messages.select(*MESSAGE_COLUMNS).distinct()


def read_topic_table(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Batch replay of one topic table as a deduplicated message frame."""
    raw = spark.read.parquet(table_path(data_dir, topic))
    return distinct_records(as_message_frame(raw))


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     streaming: bool = True, starting_offsets: str = "latest",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Live Kafka topic as the message frame; keys are ignored.

    Needs the Spark Kafka connector on the classpath.  Each offset is read once
    per query, so no dedup is needed.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if streaming:
        reader = reader.option("startingOffsets", starting_offsets)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
    )


def read_topic_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of replay files read as an unbounded stream.

    New files dropped into ``source_dir`` are picked up by later micro-batches;
    the checkpoint of the consuming query records which files were read.
    """
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_message_frame(reader.parquet(source_dir))
