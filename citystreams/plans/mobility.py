"""Reports for bike and bus riders: empty or full bike stations, and waits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import decoders
from citystreams.operators.following import with_next
from citystreams.plans.feeds import FeedTables
from citystreams.sources import topics

HOUR_S = 3600
DIGITS = r"^[0-9]+\z"
# Local time texts, always one hour ahead of UTC, with their parsing patterns.
LOCAL_TIMES = {r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z": "yyyy-MM-dd HH:mm:ssXXX",
               r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z": "dd/MM/yyyy HH:mm:ssXXX"}
LOCAL_ZONE = "+01:00"
NO_ESTIMATE = "999999"


def local_seconds(text: Column) -> Column:
    """Seconds since 1970 of a local time text; NULL unless it is valid."""
    found = [F.when(text.rlike(form), F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(LOCAL_ZONE)), F.lit(pattern))))
             for form, pattern in LOCAL_TIMES.items()]
    return F.coalesce(*found)


def bike_snapshots(bike_records: DataFrame) -> DataFrame:
    """Usable snapshots, one per station and time: the first that arrived."""
    usable = bike_records.select(
        "id", local_seconds(F.col("timestamp")).alias("at"), "dock_bikes", "free_bases", "arrival_ts",
        "kafka_partition", "kafka_offset").where(
            F.col("id").isNotNull() & F.col("at").isNotNull()
            & F.col("dock_bikes").rlike(DIGITS) & F.col("free_bases").rlike(DIGITS))
    first = usable.groupBy("id", "at").agg(F.min_by(
        F.struct("dock_bikes", "free_bases"), F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("s"))
    return first.select("id", "at", F.col("s.dock_bikes").cast("double").alias("bikes"),
                        F.col("s.free_bases").cast("double").alias("bases"))


def held_snapshots(snapshots: DataFrame, longest_s: int = HOUR_S) -> DataFrame:
    """Snapshots with ``until``: the station's next one, at most ``longest_s``
    later; the last one of a station holds for no time."""
    following = with_next(snapshots, ["id"], "at", longest_s)
    return following.select("*", F.when(F.col("next").isNull(), F.col("at")).otherwise(
        F.least(F.col("next"), F.col("at") + longest_s)).alias("until"))


def bike_availability(snapshots: DataFrame) -> DataFrame:
    """Per station and clock hour: seconds known, seconds without a bike and
    without a free base, and the average number of bikes over time."""
    held = held_snapshots(snapshots).where("until > at")
    hours = held.withColumn("h", F.explode(F.sequence(F.floor(F.col("at") / HOUR_S), F.floor((F.col("until") - 1) / HOUR_S))))
    seconds = F.least(F.col("until"), (F.col("h") + 1) * HOUR_S) - F.greatest(F.col("at"), F.col("h") * HOUR_S)
    part = hours.select("id", "h", seconds.alias("s"), "bikes", "bases")
    during = lambda condition: F.sum(F.when(condition, F.col("s")).otherwise(0))
    return part.groupBy("id", F.timestamp_seconds(F.col("h") * HOUR_S).alias("hour")).agg(
        F.sum("s").alias("known_seconds"), during(F.col("bikes") == 0).alias("empty_seconds"),
        during(F.col("bases") == 0).alias("full_seconds"), (F.sum(F.col("bikes") * F.col("s")) / F.sum("s")).alias("mean_bikes"))


def announced_waits(bus_records: DataFrame) -> DataFrame:
    """One row per message and line that it names, with the seconds until the
    line's next bus, or NULL where none is announced."""
    lines = F.array_distinct(F.concat(F.transform("StopLine", lambda s: s["Label"]),
                                      F.transform("ArriveEstimation", lambda e: e["idLine"])))
    named = bus_records.where(F.col("idStop").isNotNull()).select(
        "idStop", F.explode(F.array_compact(lines)).alias("idLine"), "ArriveEstimation",
        F.timestamp_seconds(F.floor(F.unix_micros("arrival_ts") / (HOUR_S * 1_000_000)) * HOUR_S).alias("hour"))
    estimate = lambda e: F.when(e["TimeLeftBus"].rlike(DIGITS) & (e["TimeLeftBus"] != NO_ESTIMATE), e["TimeLeftBus"].try_cast("long"))
    own = F.filter("ArriveEstimation", lambda e: e["idLine"] == F.col("idLine"))
    return named.select("idStop", "idLine", "hour", F.array_min(F.transform(own, estimate)).alias("wait"))


def waiting_times(waits: DataFrame) -> DataFrame:
    """Exact typical and longest waits per stop, line and hour.

    Equal waits are counted first, and running counts over them give the
    percentiles, so no list of all waits is ever held."""
    group = ["idStop", "idLine", "hour"]
    counted = waits.groupBy(*group, "wait").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.select("*", F.sum(known).over(whole).alias("all"), F.sum(known).over(upto).alias("upto"))
    least = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("all") * tenths, F.col("wait")))
    return running.groupBy(*group).agg(
        F.sum("n").alias("messages"), F.sum(F.when(F.col("wait").isNull(), F.col("n")).otherwise(0)).alias("unannounced"),
        least(5).alias("median_wait"), least(9).alias("p90_wait"), F.max("wait").alias("max_wait"))


# --- queries over a data folder ------------------------------------------

def bike_availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each bike station was empty or full, hour by hour."""
    messages = FeedTables(spark, data_dir).messages(schemas.BIKE_TOPIC)
    return bike_availability(bike_snapshots(decoders.BIKE.records(messages)))


def bus_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits for the next bus per stop, line and hour.

    A message that was sent again counts once, when it first arrived."""
    raw = topics.as_message_frame(spark.read.parquet(topics.table_path(data_dir, schemas.BUS_TOPIC)))
    once = raw.groupBy("value").agg(F.min(F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("first"))
    return waiting_times(announced_waits(decoders.BUS.records(once.select("value", "first.*"))))
