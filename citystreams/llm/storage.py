"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` under ``spark.checkpoint.dir``, or under the
    session's warehouse folder where that setting is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scratch"
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` once as Parquet to the shared folder and read them back.

    Later steps start from the written table, so a lost executor costs only
    the step at hand, and a table used twice is computed once."""
    path = shared_path(rows.sparkSession, name)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Stored tables that are removed once later steps no longer need them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, list[str]] = {}

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = shared_path(self.spark, name)
        rows.write.parquet(path)
        self.paths.setdefault(name, []).append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove all tables that this object has written under these names."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in [path for name in names for path in self.paths.pop(name, [])]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within, Spark removes a query's shuffle files when the query ends, not at
    some later garbage collection. Meant for chains of ``stored`` steps, whose
    shuffles no later step reads."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
