"""Air-quality enrichment: each valid air reading joined to the recent mean
traffic intensity around its station.

Stages, all declarative:

1. Traffic readings whose intensity is "" or an integer are kept (others are
   refused) and summed per sensor and slide bucket. Each sum is tagged with the
   first station whose nearby list holds its sensor; unmapped sensors drop here.
2. Sensor means: per sensor, a 5-minute window sliding every 10 s (urban) or
   1 s (interurban); sum of intensities (blanks add 0) integer-divided by all
   readings.
3. Station means: per station, a 5-minute window sliding every second over
   the sensor means, each timed at its window end minus 1 microsecond.
4. Each air message at time t pairs with every station mean of its station
   whose window ends in (5*floor(t/5), 5*floor(t/5) + 5] seconds.

Stages 2 and 3 use ``operators.sliding``: each input row is touched once and
only output windows are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams import schemas
from citystreams.functions import decoders
from citystreams.functions import readings as R
from citystreams.operators import lookups, sliding
from citystreams.plans.feeds import INTERURBAN, URBAN, FeedTables

WINDOW_S = 300
URBAN_SLIDE_S = 10
INTERURBAN_SLIDE_S = 1
STATION_SLIDE_S = 1
JOIN_WINDOW_S = 5
DEFAULT_BAND = "sum1000"


# --- intensities -----------------------------------------------------------

def checked_intensities(traffic: DataFrame) -> DataFrame:
    """Feed-tagged traffic records with ``intensity`` and a ``reason``."""
    return traffic.select("feed", "kafka_partition", "kafka_offset", "codigo", "arrival_ts",
                          "intensidad",
                          R.intensity_value(F.col("intensidad")).alias("intensity"),
                          R.intensity_problem(F.col("intensidad")).alias("reason"))


def parse_intensity(traffic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Readings whose intensity can be averaged: "" (no value) or an integer.
    ``keep`` names columns of ``checked_intensities`` to carry along."""
    return (checked_intensities(traffic).where(F.col("reason").isNull())
            .select(*(keep or []), "feed", "codigo", "arrival_ts", "intensidad", "intensity"))


# --- sensor and station means ---------------------------------------------

def feed_slide(urban_slide_s: int = URBAN_SLIDE_S, interurban_slide_s: int = INTERURBAN_SLIDE_S):
    """Slide of each reading's feed, in seconds."""
    return F.when(F.col("feed") == URBAN, F.lit(urban_slide_s)).otherwise(F.lit(interurban_slide_s))


def sensor_mean_spans(intensities: DataFrame, extra_keys: list[str] | None = None,
                      window_s: int = WINDOW_S, urban_slide_s: int = URBAN_SLIDE_S,
                      interurban_slide_s: int = INTERURBAN_SLIDE_S) -> DataFrame:
    """Spans of equal sliding means for both feeds in one pass, each with its
    feed's slide (``_slide``)."""
    for slide in (urban_slide_s, interurban_slide_s):
        if window_s % slide:
            raise ValueError("the window size must be a multiple of the slide")
    keys = ["feed", "codigo", *(extra_keys or [])]
    return sliding.integer_mean_spans(intensities, keys, window_s,
                                      feed_slide(urban_slide_s, interurban_slide_s))


def sensor_means(intensities: DataFrame, extra_keys: list[str] | None = None,
                 window_s: int = WINDOW_S, urban_slide_s: int = URBAN_SLIDE_S,
                 interurban_slide_s: int = INTERURBAN_SLIDE_S) -> DataFrame:
    """Sliding integer means of both feeds (feed, codigo, window_end, mean)."""
    spans = sensor_mean_spans(intensities, extra_keys, window_s, urban_slide_s, interurban_slide_s)
    return sliding.explode_spans(spans).select(
        "feed", "codigo", *(extra_keys or []),
        F.timestamp_micros(F.col("_m") * F.col("_slide") * sliding.MICROS).alias("window_end"), "mean")


def station_means(tagged_means: DataFrame, window_s: int = WINDOW_S,
                  slide_s: int = STATION_SLIDE_S) -> DataFrame:
    """Per station, the average of the sensor means emitted in each window.

    Every emitted sensor mean counts once, so a sensor on a 1 s slide weighs
    ten times one on a 10 s slide.
    """
    return sliding.sliding_average(tagged_means, ["estacion"], window_s, slide_s)


def station_mean_spans(spans: DataFrame, window_s: int = WINDOW_S,
                       slide_s: int = STATION_SLIDE_S, block: int = 3600) -> DataFrame:
    """Spans of equal station means (``_total`` / ``_n``) straight from
    sensor-mean spans, without one row per sensor and second.

    ``spans`` has ``feed``, ``estacion``, ``_slide`` (the feed's slide in
    seconds), ``_from`` / ``_to`` window indexes and ``mean``.  Per station
    and feed, the spans are summed as step functions (sum of means, number of
    sensors) and only then spread over the window ends, so the rows grow with
    stations times seconds, not sensors times seconds.  The span events are
    combined per station and position before the running sum, so a station
    with a third of all sensors still sorts at most two events per position.
    Each sensor mean is timed at its window end minus 1 microsecond.
    """
    stepped = sliding.step_sums(
        spans.select("feed", "estacion", "_slide", "_from", "_to", F.col("mean").alias("_total"),
                     F.lit(1).cast("bigint").alias("_n")),
        ["feed", "estacion", "_slide"], F.col("_from"), F.col("_to"), ["_total", "_n"], block,
        combine=True)
    ends = sliding.explode_spans(stepped.where(F.col("_n") > 0))
    slide_us = slide_s * sliding.MICROS
    buckets = (ends
               .select("estacion", "_total", "_n",
                       F.floor((F.col("_m") * F.col("_slide") * sliding.MICROS - 1) / slide_us)
                       .cast("bigint").alias("_b"))
               .groupBy("estacion", "_b").agg(F.sum("_total").alias("_total"), F.sum("_n").alias("_n")))
    return sliding.average_spans(buckets, ["estacion"], window_s, slide_s, block)


def mapped_intensities(intensities: DataFrame, proximity_rows: DataFrame,
                       band: str = DEFAULT_BAND) -> DataFrame:
    """Intensities of sensors near some station, tagged with that station."""
    return lookups.drop_unmapped(intensities, proximity_rows, band)


# --- air readings ----------------------------------------------------------

def checked_air(air_records: DataFrame) -> DataFrame:
    """Decoded air records with their last valid hour, or a reason."""
    hour = R.last_valid_hour(F.col("listaHoras"))
    return air_records.select(
        "*", hour.alias("_hour"),
        F.when(hour.isNull(), F.lit("no hour flagged V")).alias("reason"))


def project_air(air_records: DataFrame, station_rows: DataFrame,
                keep: list[str] | None = None) -> DataFrame:
    """Air output fields for each air record that has a valid hour.

    ``tecnicaCod`` carries the station code and an unknown station loses its
    code, as the published record layout does.  ``keep`` names input columns
    to carry along.
    """
    valid = checked_air(air_records).where(F.col("reason").isNull())
    joined = lookups.attach_station(valid, station_rows).withColumn("_p", lookups.pollutant_entry())
    hit = F.col("_st_hit").isNotNull()
    unknown = F.lit(lookups.UNKNOWN)
    pollutant = F.col("_p").isNotNull()
    return joined.select(
        *(keep or []),
        F.when(hit, F.col("_st_name")).otherwise(unknown).alias("estacion"),
        F.when(hit, F.col("_st_numero")).otherwise(unknown).alias("codigoEst"),
        F.when(hit, F.col("_st_x")).otherwise(unknown).alias("Xcoord"),
        F.when(hit, F.col("_st_y")).otherwise(unknown).alias("Ycoord"),
        R.reading_time_label(F.col("fecha"), F.col("_hour")["hora"]).alias("fechaHora"),
        F.when(pollutant, F.col("_p")["magnitud"]).otherwise(unknown).alias("magnitudNombre"),
        F.col("magnitud").alias("magnitudCod"),
        F.when(pollutant, F.col("_p")["tecnica"]).otherwise(unknown).alias("tecnicaNom"),
        F.when(hit, F.col("_st_numero")).otherwise(unknown).alias("tecnicaCod"),
        F.col("_hour")["valor"].alias("valor"),
    )


def join_window_index(ts_col: str, window_s: int = JOIN_WINDOW_S, offset_us: int = 0):
    return sliding.bucket_index(F.col(ts_col), window_s, offset_us)


def pair_with_station_means(air: DataFrame, means: DataFrame, code_col: str = "_code",
                            window_s: int = JOIN_WINDOW_S) -> DataFrame:
    """Equi-join of air rows and station means on (station code, join window).

    A station mean ending at f belongs to the tumbling window that holds
    f minus 1 microsecond; an air row at t to the one that holds t.
    """
    left = air.withColumn("_k", join_window_index("arrival_ts", window_s))
    right = means.select(F.col("estacion").alias("_m_station"),
                         F.col("window_end").alias("_m_end"),
                         F.col("mean").alias("nivelIntensidadTrafico"),
                         join_window_index("window_end", window_s, -1).alias("_m_k"))
    return left.join(right, (F.col(code_col) == F.col("_m_station")) & (F.col("_k") == F.col("_m_k")))


class AirJob:
    """The stages of the air job over one data folder, built lazily."""

    def __init__(self, tables: FeedTables, band: str = DEFAULT_BAND):
        self.tables = tables
        self.band = band

    def intensities(self) -> DataFrame:
        return parse_intensity(self.tables.traffic_records())

    def mapped_sensor_spans(self) -> DataFrame:
        """Spans of the sliding means of sensors near a station, both feeds.

        Readings are summed before the station lookup, so that a busy sensor
        brings at most one row per slide bucket into the join."""
        buckets = sliding.reading_buckets(self.intensities(), ["feed", "codigo"], feed_slide())
        tagged = lookups.drop_unmapped(buckets, self.tables.proximity_lines(), self.band)
        return sliding.bucket_mean_spans(tagged, ["feed", "codigo", "estacion"], WINDOW_S)

    def mapped_sensor_means(self) -> DataFrame:
        return sliding.explode_spans(self.mapped_sensor_spans()).select(
            "feed", "codigo", "estacion",
            F.timestamp_micros(F.col("_m") * F.col("_slide") * sliding.MICROS).alias("window_end"), "mean")

    def station_means(self) -> DataFrame:
        return sliding.explode_averages(station_mean_spans(self.mapped_sensor_spans()), ["estacion"], STATION_SLIDE_S)

    def air_records(self) -> DataFrame:
        return self.tables.records(decoders.AIR)

    def enriched(self) -> DataFrame:
        projected = project_air(self.air_records(), self.tables.station_lines(),
                                keep=[F.col("estacion").alias("_code"), "arrival_ts"])
        paired = pair_with_station_means(projected, self.station_means())
        return paired.select(*schemas.AIR_OUTPUT_FIELDS)

    def window_join(self) -> DataFrame:
        valid = checked_air(self.air_records()).where(F.col("reason").isNull())
        left = valid.select(F.col("estacion").alias("_code"), "magnitud", "arrival_ts")
        paired = pair_with_station_means(left, self.station_means())
        return paired.select(F.col("_code").alias("estacion"), "magnitud", "arrival_ts",
                             F.col("_m_end").alias("window_end"), "nivelIntensidadTrafico")

    def rejects(self) -> DataFrame:
        """Every record the job refuses before its windows, with a reason."""
        t = self.tables
        parts = []
        for decoder, topic in ((decoders.URBAN, schemas.URBAN_TOPIC),
                               (decoders.INTERURBAN, schemas.INTERURBAN_TOPIC)):
            checked = t.checked(decoder)
            problem = F.coalesce(F.col("reason"), R.intensity_problem(F.col("intensidad")))
            parts.append(checked.where(problem.isNotNull()).select(
                F.lit(topic).alias("feed"), "kafka_partition", "kafka_offset", "value",
                problem.alias("reason"), "arrival_ts"))
        air = t.checked(decoders.AIR)
        problem = F.coalesce(F.col("reason"), F.when(R.last_valid_hour(F.col("listaHoras")).isNull(),
                                                     F.lit("no hour flagged V")))
        parts.append(air.where(problem.isNotNull()).select(
            F.lit(schemas.AIR_TOPIC).alias("feed"), "kafka_partition", "kafka_offset", "value",
            problem.alias("reason"), "arrival_ts"))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- queries over a data folder ------------------------------------------

def _job(spark: SparkSession, data_dir: str) -> AirJob:
    return AirJob(FeedTables(spark, data_dir))


def air_quality_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched air rows (the AIR job's output)."""
    return _job(spark, data_dir).enriched()


def air_job_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).rejects().drop("arrival_ts")


def parse_intensity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).intensities()


def urban_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _job(spark, data_dir).intensities().where(F.col("feed") == URBAN)
    return sliding.sliding_integer_mean(rows, ["codigo"], WINDOW_S, URBAN_SLIDE_S)


def interurban_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _job(spark, data_dir).intensities().where(F.col("feed") == INTERURBAN)
    return sliding.sliding_integer_mean(rows, ["codigo"], WINDOW_S, INTERURBAN_SLIDE_S)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding means of all urban and interurban sensors in one frame."""
    return sensor_means(_job(spark, data_dir).intensities())


def assign_station_rows(spark: SparkSession, data_dir: str, band: str = DEFAULT_BAND) -> DataFrame:
    tables = FeedTables(spark, data_dir)
    return lookups.assign_station(tables.traffic_records(), tables.proximity_lines(), band)


def drop_unmapped_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor means of sensors near a station, tagged with the station."""
    return (_job(spark, data_dir).mapped_sensor_means()
            .select("feed", "codigo", "window_end", "mean", "estacion"))


def station_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).station_means()


def window_join_air_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).window_join()


def air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).air_records()


def project_air_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = FeedTables(spark, data_dir)
    return project_air(_job(spark, data_dir).air_records(), tables.station_lines())


def last_valid_hour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    air = _job(spark, data_dir).air_records()
    hour = R.last_valid_hour(F.col("listaHoras"))
    return air.select("kafka_partition", "kafka_offset", hour["hora"].alias("hora"),
                      hour["valor"].alias("valor"))


def reading_time_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = checked_air(_job(spark, data_dir).air_records()).where(F.col("reason").isNull())
    return valid.select("kafka_partition", "kafka_offset",
                        R.reading_time_label(F.col("fecha"), F.col("_hour")["hora"]).alias("fechaHora"))


def lookup_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = FeedTables(spark, data_dir)
    return lookups.lookup_station(_job(spark, data_dir).air_records(), tables.station_lines())


def lookup_pollutant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = FeedTables(spark, data_dir)
    return lookups.lookup_pollutant(_job(spark, data_dir).air_records(), tables.station_lines())
