"""Whole traffic jams: congestion episodes of neighbouring sensors, joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams import session
from citystreams.functions import places
from citystreams.operators.components import connected_components
from citystreams.plans.congestion import located_episodes
from citystreams.plans.feeds import FeedTables

NEIGHBOURS_M = 250.0
SENSOR = ["feed", "codigo"]
#: Clock periods in which episodes are compared.
PERIOD_US = 600_000_000
#: Clock periods in which a cell's episodes are joined to clumps.
CLUMP_US = 3_600_000_000
#: Grid cells to the width of the reach: any two sensors of one cell are neighbours.
CELLS = 1.5


def clumps(placed: DataFrame, reach_m: float) -> DataFrame:
    """``placed`` episodes (``episode``, ``x``, ``y``, ``s``, ``e``) with their
    grid cell (``i``, ``j``) and ``clump``: the earliest of the cell's episodes that
    follow each other without a gap, which all belong to one jam."""
    cell = lambda c: F.floor(F.col(c) * CELLS / reach_m)
    dealt = placed.withColumn("i", cell("x")).withColumn("j", cell("y")).withColumn("_block", F.floor(F.col("s") / CLUMP_US))
    order = Window.partitionBy("i", "j", "_block").orderBy("episode")
    reached = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = dealt.withColumn("_opens", F.when(F.coalesce(reached >= F.col("s"), F.lit(False)), None).otherwise(F.col("episode")))
    return opens.withColumn("clump", F.last("_opens", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_opens", "_block")


def linked_clumps(episodes: DataFrame, reach_m: float) -> DataFrame:
    """Pairs of clumps (``a``, ``b``) with episodes at most ``reach_m`` apart that
    share an instant. Episodes meet those of the cells around them, per clock
    period; however many of two clumps are neighbours, one link is kept."""
    dealt = episodes.select("clump", "x", "y", "s", "e", "i", "j", F.explode(
        F.sequence(F.floor(F.col("s") / PERIOD_US), F.floor(F.col("e") / PERIOD_US))).alias("period"))
    # Half of the cells around, and the own one: each pair of cells meets once.
    around = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) >= (0, 0)]
    step = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in around]))
    one = dealt.withColumn("_step", step).select(
        F.col("clump").alias("a"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("s").alias("_s"), F.col("e").alias("_e"),
        (F.col("i") + F.col("_step.i")).alias("i"), (F.col("j") + F.col("_step.j")).alias("j"), "period")
    apart = F.sqrt((F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2)
    return one.join(dealt.withColumnRenamed("clump", "b"), ["i", "j", "period"]).where(
        (F.col("a") != F.col("b")) & (F.col("s") <= F.col("_e")) & (F.col("_s") <= F.col("e")) & (apart <= reach_m)).select("a", "b").distinct()


def traffic_jams(episodes: DataFrame, reach_m: float = NEIGHBOURS_M) -> DataFrame:
    """One row per jam: where and when it began, its end, and how far it spread.

    ``episodes`` are those of ``congestion.located_episodes``, read
    more than once and so best from a written table. An episode is named by its
    start, feed and sensor, so the smallest name in a jam is its earliest one."""
    named = episodes.select("*", F.struct("started_at", "feed", "codigo").alias("episode"), F.struct(*SENSOR).alias("sensor"),
                            places.plain_number(F.col("Xcoord")).alias("x"), places.plain_number(F.col("Ycoord")).alias("y"))
    # Without a catalogue match the position reads -1, -1.
    placed = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("matched")
    own = clumps(named.where(placed).select(
        "episode", "x", "y", F.unix_micros("started_at").alias("s"), F.unix_micros("ended_at").alias("e")), reach_m)
    found = connected_components(linked_clumps(own, reach_m))
    joined = own.select("episode", "clump").join(found.withColumnRenamed("node", "clump"), "clump", "left").select(
        "episode", F.coalesce("component", "clump").alias("component"))
    member = named.join(joined, "episode", "left").withColumn("component", F.coalesce("component", "episode"))
    jams = member.groupBy("component").agg(
        F.max("ended_at").alias("ended_at"), F.count_distinct("sensor").alias("sensors"), F.sum("readings").alias("readings"))
    first = named.select(F.col("episode").alias("component"), "nombre", F.col("x").alias("x0"), F.col("y").alias("y0"))
    away = F.sqrt((F.col("x") - F.col("x0")) ** 2 + (F.col("y") - F.col("y0")) ** 2)
    # A jam of several episodes has positions for all of them.
    reach = member.select("component", "x", "y").join(first, "component").groupBy("component", "nombre").agg(F.max(away).alias("reach"))
    return jams.join(reach, "component").select(
        "component.feed", "component.codigo", "component.started_at", "ended_at", "nombre", "sensors", "readings",
        F.coalesce("reach", F.lit(0.0)).alias("reach"))


def traffic_jam_spread(spark: SparkSession, data_dir: str, reach_m: float = NEIGHBOURS_M) -> DataFrame:
    """The jams of both traffic feeds; neighbours are at most ``reach_m`` apart."""
    folder = session.new_scratch_folder(spark, "episodes")
    located_episodes(FeedTables(spark, data_dir)).write.parquet(folder)
    return traffic_jams(spark.read.parquet(folder), reach_m)
