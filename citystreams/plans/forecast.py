"""Forecasts of each traffic sensor's intensity for the next four quarter-hours.

A sensor's future is forecast from its plain average and from how far its last
hour and last quarter-hour depart from it. How much such a departure tells,
for each quarter-hour ahead, is learnt from all sensors' own past. The fitted
model is a saved Spark ML pipeline, and every forecast is made with the saved one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystreams import session
from citystreams.plans import air
from citystreams.plans.feeds import FeedTables

QUARTER_S, AHEAD = 900, 4
SENSOR = ["feed", "codigo"]
#: Quarter-hours before the forecast that the model is fitted on.
FITTED_QUARTERS = 7 * 96
DEPARTURES = ["hour_0", "hour_1", "hour_2", "hour_3", "last_0", "last_1", "last_2", "last_3"]
FEATURES = ["average", *DEPARTURES]


def quarter_sums(intensities: DataFrame, start: dt.datetime) -> DataFrame:
    """Readings summed per sensor and quarter-hour ``q`` after ``start``;
    negative ones lie before it."""
    q = F.floor((F.unix_micros("arrival_ts") - F.unix_micros(F.lit(start))) / (QUARTER_S * 1_000_000))
    return (intensities.dropna(subset=["codigo", "intensity"]).groupBy(*SENSOR, q.alias("q"))
            .agg(F.sum(F.col("intensity").cast("double")).alias("total"), F.count(F.lit(1)).alias("n")))


def _features(average, hour, last, ahead) -> list:
    """Departures of the last hour and quarter from the average, each in the
    column of its distance ahead; a silent period departs by nothing."""
    departure = {"hour": F.coalesce(hour - average, F.lit(0.0)), "last": F.coalesce(last - average, F.lit(0.0))}
    return [average.alias("average"), *[
        F.when(ahead == int(name[-1]), departure[name[:4]]).otherwise(0.0).alias(name) for name in DEPARTURES]]


def past_cases(sums: DataFrame) -> DataFrame:
    """Every past quarter-hour as a forecast from one to four quarters before:
    the features that were known then, and the ``actual`` average."""
    order = Window.partitionBy(*SENSOR).orderBy("q")
    past = sums.where(F.col("q") < 0)
    cases = None
    for ahead in range(AHEAD):
        mean = lambda first: F.sum("total").over(order.rangeBetween(first, -ahead - 1)) / F.sum("n").over(
            order.rangeBetween(first, -ahead - 1))
        seen = past.select("q", (F.col("total") / F.col("n")).alias("actual"), mean(Window.unboundedPreceding).alias("_all"),
                           mean(-ahead - 4).alias("_hour"), mean(-ahead - 1).alias("_last"))
        own = seen.where(F.col("_all").isNotNull() & (F.col("q") >= -FITTED_QUARTERS)).select(
            *_features(F.col("_all"), F.col("_hour"), F.col("_last"), F.lit(ahead)), "actual")
        cases = own if cases is None else cases.unionByName(own)
    return cases


def train(sums: DataFrame, model_dir: str) -> None:
    """Fit the model on readings before the start, and save it in a new folder.

    Where the departures did not help on the past, or there is no past, the saved
    model forecasts the plain average."""
    spark = sums.sparkSession
    # With nothing else to learn from, the average alone is the forecast.
    anchor = spark.createDataFrame(
        [(float(i == 0), *[float(i == j) for j in range(1, len(FEATURES))], float(i == 0)) for i in range(len(FEATURES))],
        ", ".join(f"{name} double" for name in [*FEATURES, "actual"]))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="actual", predictionCol="predicted", fitIntercept=False, standardization=False, solver="normal")])
    cases = past_cases(sums)
    model = pipeline.fit(cases.unionByName(anchor))
    error = lambda guess: F.avg(F.abs(F.col("actual") - F.col(guess)))
    fitted, plain = model.transform(cases).agg(error("predicted"), error("average")).first()
    if fitted is not None and not fitted <= plain:
        model = pipeline.fit(anchor)
    model.save(model_dir)


def forecast(sums: DataFrame, start: dt.datetime, model_dir: str) -> DataFrame:
    """Forecasts with a saved model for every sensor heard before ``start``, with
    the sensor's plain ``average`` and, where known by now, the ``actual`` one."""
    mean = lambda since: F.sum(F.when(F.col("q") >= since, F.col("total"))) / F.sum(F.when(F.col("q") >= since, F.col("n")))
    known = sums.where(F.col("q") < 0).groupBy(*SENSOR).agg(
        (F.sum("total") / F.sum("n")).alias("_all"), mean(-4).alias("_hour"), mean(-1).alias("_last"))
    slots = known.withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(AHEAD - 1).cast("long"))))
    cases = slots.select(*SENSOR, "q", *_features(F.col("_all"), F.col("_hour"), F.col("_last"), F.col("q")))
    actual = sums.where(F.col("q").between(0, AHEAD - 1)).select(*SENSOR, "q", (F.col("total") / F.col("n")).alias("actual"))
    slot_start = F.timestamp_micros(F.unix_micros(F.lit(start)) + F.col("q") * (QUARTER_S * 1_000_000))
    return (PipelineModel.load(model_dir).transform(cases).join(actual, [*SENSOR, "q"], "left")
            .select(*SENSOR, slot_start.cast("timestamp").alias("slot_start"), "predicted", "actual", "average"))


def default_start(intensities: DataFrame) -> dt.datetime | None:
    """An hour before the newest reading, at the full quarter-hour before."""
    newest = F.unix_seconds(F.max("arrival_ts")) - 3600
    return intensities.dropna(subset=["codigo", "intensity"]).agg(
        F.timestamp_seconds(newest - F.pmod(newest, F.lit(QUARTER_S)))).first()[0]


def _forecast_of(spark: SparkSession, data_dir: str, start: dt.datetime | None, model_dir: str | None) -> DataFrame:
    readings = air.parse_intensity(FeedTables(spark, data_dir).traffic_records())
    start = start or default_start(readings) or dt.datetime(1970, 1, 1)
    model_dir = model_dir or session.new_scratch_folder(spark, "traffic_model")
    sums = quarter_sums(readings, start)
    train(sums, model_dir)
    return forecast(sums, start, model_dir)


def traffic_forecast_job(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                         model_dir: str | None = None) -> DataFrame:
    """Train on a folder's readings before ``start``, save the model, and forecast
    the four quarter-hours from there."""
    return _forecast_of(spark, data_dir, start, model_dir).drop("average")


def traffic_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the forecasts, beside that of always forecasting
    the sensor's plain average, per feed and quarter-hour."""
    error = lambda guess: F.avg(F.abs(F.col("actual") - F.col(guess)))
    return _forecast_of(spark, data_dir, None, None).where(F.col("actual").isNotNull()).groupBy("feed", "slot_start").agg(
        F.count(F.lit(1)).alias("sensors"), error("predicted").alias("forecast_error"), error("average").alias("average_error"))
