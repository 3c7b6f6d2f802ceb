"""Hourly pollution for the area around the air stations, as map cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams.functions import places
from citystreams.operators import lookups
from citystreams.plans import air, history
from citystreams.plans.feeds import FeedTables
from citystreams.sinks.latest_rows import newest_rows

#: Cells are one hundredth of a degree wide and high.
CELLS_PER_DEGREE = 100
REACH_M = 5000.0
LEAST_DISTANCE_M = 1.0


def great_circle(lat_a, lon_a, lat_b, lon_b):
    """Metres between two positions in degrees, on a sphere."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(x) for x in (lat_a, lon_a, lat_b, lon_b))
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return 2 * places.EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def cells_in_reach(station_rows: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """(estacion, cell_y, cell_x, distance) for every cell whose centre lies
    within reach of a station; cells go on across the date line."""
    first = lookups.first_by_ordinal(station_rows, ["numero"], ["Xcoord", "Ycoord"])
    lat, lon = F.col("lat"), F.col("lon")
    placed = first.select(F.col("numero").alias("estacion"), places.plain_number(F.col("Xcoord")).alias("lat"),
                          places.plain_number(F.col("Ycoord")).alias("lon")).where(lat.between(-90, 90) & lon.between(-180, 180))
    turn = math.degrees(reach_m / places.EARTH_RADIUS_M)
    cell = lambda degrees: F.floor(degrees * CELLS_PER_DEGREE)
    # A circle is widest towards the pole; one that holds the pole has all longitudes.
    highest = F.abs(lat) + turn
    wide = F.when(highest >= 90, 180.0).otherwise(F.least(F.lit(180.0), turn / F.cos(F.radians(highest))))
    rows = placed.withColumn("cell_y", F.explode(F.sequence(
        F.greatest(cell(lat - turn), F.lit(-90 * CELLS_PER_DEGREE)), F.least(cell(lat + turn), F.lit(90 * CELLS_PER_DEGREE - 1)))))
    around = 360 * CELLS_PER_DEGREE
    columns = F.array_distinct(F.transform(F.sequence(cell(lon - wide), cell(lon + wide)),
                                           lambda x: F.pmod(x + around // 2, F.lit(around)) - around // 2))
    near = rows.withColumn("cell_x", F.explode(columns))
    centre = lambda name: (F.col(name) + 0.5) / CELLS_PER_DEGREE
    return near.select("estacion", "cell_y", "cell_x", great_circle(lat, lon, centre("cell_y"), centre("cell_x")).alias("distance")).where(
        F.col("distance") <= reach_m)


def pollution_cells(hours: DataFrame, cells: DataFrame) -> DataFrame:
    """Each pollutant's hourly values spread over the cells in reach of their
    stations, weighted by the inverse square of the distance."""
    usable = hours.where((F.col("isValid") == "V") & places.plain_number(F.col("valor")).isNotNull()).select(
        *history.HOUR_KEYS, places.plain_number(F.col("valor")).alias("valor"))
    weight = 1 / F.greatest(F.col("distance"), F.lit(LEAST_DISTANCE_M)) ** 2
    average = F.sum(F.col("valor") * weight) / F.sum(weight)
    return usable.join(cells, "estacion").groupBy("magnitud", "fecha", "hora", "cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("stations"),
        F.greatest(F.min("valor"), F.least(F.max("valor"), average)).alias("valor"))


def air_pollution_map(spark: SparkSession, data_dir: str, reach_m: float = REACH_M) -> DataFrame:
    """Estimated pollution per hour and map cell around the stations."""
    tables = FeedTables(spark, data_dir)
    entries = history.hour_entries(air.AirJob(tables).air_records())
    return pollution_cells(newest_rows(entries, history.HOUR_KEYS, history.HOUR_ORDER), cells_in_reach(tables.station_lines(), reach_m))
