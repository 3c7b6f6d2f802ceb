"""Which fields and value types the feeds really send."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas, session
from citystreams.functions import decoders
from citystreams.functions import json_fields as J
from citystreams.plans.feeds import FeedTables

NODES = "array<struct<path:string,value:variant>>"
KINDS = "array<struct<path:string,type:string>>"
#: Levels of nesting that one pass over a feed lists; the feeds' own fields need three.
LEVELS = 4
#: Paths that the post reduction reads; the other feeds' follow from their decoders.
POST_PATHS = ["id", "text", "coordinates.coordinates[]", "place.fullName", "createdAt", "retweetCount", *[
    f"user.{name}" for name in ("id", "followers_count", "friends_count", "lang", "location", "screen_name")]]


def read_paths(feed: str) -> set[str]:
    """Every path that the feed's decoder takes a value from, or from below."""
    if feed == schemas.POST_TOPIC:
        leaves = POST_PATHS
    else:
        decoder = next(d for d in (decoders.URBAN, decoders.INTERURBAN, decoders.AIR, decoders.BIKE, decoders.BUS) if d.feed == feed)
        leaves = decoder.scalars + [f"{name}[].{key}" for name, keys in decoder.lists.items() for key in keys]
    known = set()
    for leaf in leaves:
        steps = leaf.replace("[]", ".[]").split(".")
        known.update(".".join(steps[:n]).replace(".[]", "[]") for n in range(1, len(steps) + 1))
    return known


def value_types(nodes: Column) -> Column:
    """Path and type of each node."""
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    name = lambda kind: F.coalesce(*[F.when(kind.startswith(k), F.lit(name)) for k, name in names.items()], F.lit("number"))
    kinds = F.transform(nodes, lambda n: F.struct(n["path"].alias("path"), F.schema_of_variant(n["value"]).alias("kind")))
    return F.transform(kinds, lambda n: F.struct(n["path"].alias("path"), name(n["kind"]).alias("type")))


def _below(node: Column) -> Column:
    """The nodes one level below an object or a list; none below other values."""
    path, value = node["path"], node["value"]
    keys = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), lambda e: F.struct(
        F.when(path == "", e["key"]).otherwise(F.concat(path, F.lit("."), e["key"])).alias("path"), e["value"].alias("value")))
    entries = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: F.struct(
        F.concat(path, F.lit("[]")).alias("path"), e.alias("value")))
    return F.coalesce(keys, entries, F.array().cast(NODES))


def fields_sent(messages: DataFrame, feed: str) -> DataFrame:
    """One row per path and type in a feed's messages, at any depth.

    A message's own paths are listed inside its row, ``LEVELS`` levels in one
    pass, so only the counts per path are shuffled. Messages that go deeper are
    counted under no path as well, and read again from there."""
    parsed = J.parsed_once(messages, "value", ["arrival_ts"])
    root = F.array(F.struct(F.lit("").alias("path"), F.col("_v").alias("value")))
    rows = parsed.where(J.is_object(F.col("_v"))).select("arrival_ts", root.alias("nodes"))
    known, found = sorted(read_paths(feed)), None
    while True:
        levels = [f"_level{n}" for n in range(LEVELS)]
        for above, level in zip(["nodes", *levels], levels):
            rows = rows.withColumn(level, F.flatten(F.transform(above, _below)))
        last = value_types(F.col(levels[-1]))
        goes_on = F.exists(last, lambda n: n["type"].isin("object", "array"))
        deeper = F.when(goes_on, F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("deeper").alias("type"))))
        own = F.array_distinct(F.concat(*[value_types(F.col(c)) for c in levels], F.coalesce(deeper, F.array().cast(KINDS))))
        kinds = rows.select("arrival_ts", F.explode(own).alias("f")).groupBy("f.path", "f.type").agg(
            F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"))
        folder = session.new_scratch_folder(messages.sparkSession, "fields")
        kinds.write.parquet(folder)
        kinds = messages.sparkSession.read.schema(kinds.schema).parquet(folder)
        named = kinds.where(F.col("path").isNotNull())
        found = named if found is None else found.unionByName(named)
        if kinds.where(F.col("path").isNull()).isEmpty():
            break
        rows = rows.where(goes_on).select("arrival_ts", F.col(levels[-1]).alias("nodes"))
    # A key may itself contain the sign that joins keys.
    found = found.groupBy("path", "type").agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"),
                                              F.max("last_seen").alias("last_seen"))
    return found.select(F.lit(feed).alias("feed"), "path", "type", F.col("path").isin(known).alias("known"),
                        "records", "first_seen", "last_seen")


def feed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paths and value types of all six feeds, and since when they come."""
    tables = FeedTables(spark, data_dir)
    return reduce(DataFrame.unionByName, [fields_sent(tables.messages(feed), feed) for feed in schemas.TOPICS])
