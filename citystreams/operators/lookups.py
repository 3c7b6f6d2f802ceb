"""First-match lookups against the catalogues.

A lookup file can list a key on several lines; the first line by ``ordinal``
wins.  Each catalogue is first reduced to one row per key with
``min_by(struct, ordinal)`` (partial aggregation, so repeated keys cost little)
and then joined with an equi-join.  No broadcast is forced: Catalyst
broadcasts the reduced side when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks the
actual size at run time, and larger catalogues fall back to a shuffle join
whose skewed partitions adaptive execution splits (see ``_same_keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystreams import schemas

UNKNOWN = "Unknown"


def first_by_ordinal(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key value: the fields of its first line by ordinal.

    Lines whose key is null can never match and are left out.  ``_hit`` is a
    constant true that marks a match after an outer join.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (rows.where(cond).groupBy(*keys)
            .agg(F.min_by(F.struct(*fields), "ordinal").alias("_first"))
            .select(*keys, "_first.*", F.lit(True).alias("_hit")))


def _same_keys(left: list[Column], right: list[Column]) -> Column:
    """Join condition of readings (left) with a reduced catalogue (right).

    The catalogue is already partitioned by its keys, and adaptive execution
    splits a hot key only where both sides are shuffled for the join itself.
    The hash is one more join key, which makes the join shuffle the (small)
    catalogue anew, so that a sensor with many readings is dealt over tasks.
    """
    cond = F.xxhash64(*left) == F.xxhash64(*right)
    for a, b in zip(left, right):
        cond = cond & (a == b)
    return cond


# --- traffic sensors -------------------------------------------------------

SENSOR_DEFAULTS = {"gid": UNKNOWN, "nombre": UNKNOWN, "Xcoord": "-1", "Ycoord": "-1"}


def sensor_entries(catalog_rows: DataFrame) -> DataFrame:
    """First catalogue line per (catalog, cod_cent) with gid, name, position."""
    first = first_by_ordinal(catalog_rows, ["catalog", "cod_cent"], list(SENSOR_DEFAULTS))
    return first.select(F.col("catalog").alias("_cat"), F.col("cod_cent").alias("_code"),
                        *[F.col(c).alias(f"_s_{c}") for c in SENSOR_DEFAULTS], F.col("_hit").alias("_s_hit"))


def attach_sensor(readings: DataFrame, catalog_rows: DataFrame,
                  feed_col: str = "feed", code_col: str = "codigo") -> DataFrame:
    """Add ``matched`` and the sensor's gid, nombre, Xcoord, Ycoord.

    The match is exact (case, white space and leading zeros matter) within the
    reading's own feed catalogue.  Without a match the defaults are "Unknown",
    "Unknown", "-1", "-1"; a matched null stays null.
    """
    entries = sensor_entries(catalog_rows)
    joined = readings.join(
        entries, _same_keys([F.col(feed_col), F.col(code_col)], [F.col("_cat"), F.col("_code")]), "left")
    matched = F.col("_s_hit").isNotNull()
    extra = [F.when(matched, F.col(f"_s_{c}")).otherwise(F.lit(d)).alias(c)
             for c, d in SENSOR_DEFAULTS.items()]
    return joined.select(*readings.columns, matched.alias("matched"), *extra)


def lookup_sensor(readings: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """One row per distinct (feed, codigo) with its catalogue match."""
    sensors = readings.select("feed", "codigo").distinct()
    return attach_sensor(sensors, catalog_rows).select(
        "feed", "codigo", "matched", "gid", "nombre", "Xcoord", "Ycoord")


# --- air stations ----------------------------------------------------------

def station_entries(station_rows: DataFrame) -> DataFrame:
    """First station catalogue line per numero."""
    first = first_by_ordinal(station_rows, ["numero"],
                             ["estacion", "Xcoord", "Ycoord", "contaminantes"])
    return first.select(F.col("numero").alias("_st_numero"),
                        F.col("estacion").alias("_st_name"),
                        F.col("Xcoord").alias("_st_x"), F.col("Ycoord").alias("_st_y"),
                        F.col("contaminantes").alias("_st_pollutants"),
                        F.col("_hit").alias("_st_hit"))


def attach_station(readings: DataFrame, station_rows: DataFrame,
                   code_col: str = "estacion") -> DataFrame:
    """Join each reading to its station's first catalogue line (exact code)."""
    return readings.join(station_entries(station_rows),
                         F.col(code_col) == F.col("_st_numero"), "left")


def station_fields(matched_default: str = UNKNOWN) -> dict:
    hit = F.col("_st_hit").isNotNull()
    pick = lambda c: F.when(hit, F.col(c)).otherwise(F.lit(matched_default))
    return {"matched": hit, "numero": pick("_st_numero"), "station_name": pick("_st_name"),
            "Xcoord": pick("_st_x"), "Ycoord": pick("_st_y")}


def pollutant_entry(magnitud_col: str = "magnitud"):
    """First entry of the matched station's list whose numMagnitud equals the
    reading's magnitud exactly; NULL without a station or entry."""
    return F.try_element_at(
        F.filter(F.coalesce(F.col("_st_pollutants"),
                            F.array().cast(f"array<{schemas.POLLUTANT.simpleString()}>")),
                 lambda p: p["numMagnitud"] == F.col(magnitud_col)),
        F.lit(1))


def lookup_station(air: DataFrame, station_rows: DataFrame) -> DataFrame:
    """One row per distinct estacion of the air readings with its match."""
    stations = air.select("estacion").distinct()
    f = station_fields()
    return attach_station(stations, station_rows).select(
        "estacion", f["matched"].alias("matched"), f["numero"].alias("numero"),
        f["station_name"].alias("station_name"), f["Xcoord"].alias("Xcoord"),
        f["Ycoord"].alias("Ycoord"),
        F.when(f["matched"], F.size(F.coalesce("_st_pollutants", F.array())))
        .otherwise(F.lit(0)).cast("int").alias("pollutant_count"))


POLLUTANT_DEFAULTS = [("magnitud", "pollutant_name", UNKNOWN), ("numMagnitud", "pollutant_code", "-1"),
                      ("unidadMedida", "unit", UNKNOWN), ("tecnica", "technique", UNKNOWN),
                      ("numTecnica", "technique_code", "-1")]


def lookup_pollutant(air: DataFrame, station_rows: DataFrame) -> DataFrame:
    """One row per distinct (estacion, magnitud) with the pollutant entry of
    that station's own list, or defaults."""
    pairs = air.select("estacion", "magnitud").distinct()
    joined = attach_station(pairs, station_rows).withColumn("_p", pollutant_entry())
    hit = F.col("_p").isNotNull()
    return joined.select(
        "estacion", "magnitud",
        *[F.when(hit, F.col("_p")[src]).otherwise(F.lit(d)).alias(dst)
          for src, dst, d in POLLUTANT_DEFAULTS])


# --- proximity -------------------------------------------------------------

def station_of_code(proximity_rows: DataFrame, band: str = "sum1000") -> DataFrame:
    """For each sensor code (lower-cased), the first station by ordinal whose
    ``band`` list holds it.  Codes keep their leading zeros and spaces."""
    if band not in schemas.PROXIMITY_BANDS:
        raise ValueError(f"unknown distance band {band!r}; expected one of {schemas.PROXIMITY_BANDS}")
    codes = (proximity_rows
             .select("ordinal", "estacion", F.explode(F.col("distancia")[band]).alias("code"))
             .where(F.col("code").isNotNull())
             .select("ordinal", "estacion", F.lower("code").alias("_key")))
    first = first_by_ordinal(codes, ["_key"], ["estacion"])
    return first.select(F.col("_key").alias("_px_key"), F.col("estacion").alias("_px_station"),
                        F.col("_hit").alias("_px_hit"))


def attach_station_of_sensor(rows: DataFrame, proximity_rows: DataFrame, band: str = "sum1000",
                             code_col: str = "codigo") -> DataFrame:
    """Add ``estacion``: the first station listing the sensor ignoring case, or "-1"."""
    joined = rows.join(station_of_code(proximity_rows, band),
                       _same_keys([F.lower(F.col(code_col))], [F.col("_px_key")]), "left")
    return joined.select(*rows.columns, F.when(F.col("_px_hit").isNotNull(), F.col("_px_station"))
                         .otherwise(F.lit("-1")).alias("estacion"))


def assign_station(sensors: DataFrame, proximity_rows: DataFrame, band: str = "sum1000") -> DataFrame:
    """One row per distinct (feed, codigo) with its station in ``band``."""
    distinct = sensors.select("feed", "codigo").distinct()
    return attach_station_of_sensor(distinct, proximity_rows, band).select(
        F.lit(band).alias("band"), "feed", "codigo", "estacion")


def drop_unmapped(rows: DataFrame, proximity_rows: DataFrame, band: str = "sum1000",
                  code_col: str = "codigo") -> DataFrame:
    """Keep rows whose sensor some station lists, tagged with that station.

    Written as an inner join, so unmapped sensors drop before any later work.
    """
    joined = rows.join(station_of_code(proximity_rows, band),
                       _same_keys([F.lower(F.col(code_col))], [F.col("_px_key")]), "inner")
    return joined.where(~F.col("_px_station").eqNullSafe("-1")).select(
        *rows.columns, F.col("_px_station").alias("estacion"))
