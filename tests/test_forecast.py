"""Traffic forecasts on made-up readings whose level changes for good."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citystreams.plans import forecast

START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "feed string, codigo string, arrival_ts timestamp, intensity long"


def readings(later=0):
    """Sixty sensors that each wander from level to level; ``later`` is added to
    what they send from START on."""
    draw, rows = random.Random(7), []
    for sensor in range(60):
        level = 1000.0
        for quarter in range(-40, 4):
            level += draw.gauss(0, 120)
            for i in range(3):
                at = START + dt.timedelta(minutes=15 * quarter + 4 * i)
                rows.append(("urban", f"s{sensor}", at, int(level + draw.gauss(0, 20)) + (later if quarter >= 0 else 0)))
    return rows + [("urban", "new", START, 5), ("urban", None, START - dt.timedelta(hours=1), 5),
                   ("urban", "once", START - dt.timedelta(hours=9), 70), ("urban", "blank", START - dt.timedelta(hours=1), None)]


def test_forecasts_learn_from_the_past_only(spark, scratch):
    found = {}
    for later in (0, 5000):
        sums = forecast.quarter_sums(spark.createDataFrame(readings(later), SCHEMA), START)
        forecast.train(sums, f"{scratch}/{later}")
        rows = forecast.forecast(sums, START, f"{scratch}/{later}").collect()
        assert len(rows) == 61 * 4 and all(r["predicted"] is not None for r in rows)
        found[later] = {(r["codigo"], r["slot_start"]): r for r in rows}
    assert {k: r["predicted"] for k, r in found[5000].items()} == pytest.approx({k: r["predicted"] for k, r in found[0].items()})
    known = [r for r in found[0].values() if r["actual"] is not None]
    error = lambda guess: sum(abs(r["actual"] - r[guess]) for r in known) / len(known)
    assert len(known) == 240 and error("predicted") < 0.7 * error("average")
    assert [r["predicted"] for (code, _), r in found[0].items() if code == "once"] == pytest.approx([70.0] * 4, rel=0.05)


def test_registered_forecast_is_no_worse_than_the_average(spark, small_dir):
    errors = forecast.traffic_forecast_errors(spark, small_dir).agg(
        F.sum(F.col("forecast_error") * F.col("sensors")), F.sum(F.col("average_error") * F.col("sensors"))).first()
    assert errors[0] <= 1.05 * errors[1]


def test_no_past_gives_the_plain_average(spark, scratch):
    rows = [("urban", "a", START - dt.timedelta(minutes=1), 10), ("urban", "a", START - dt.timedelta(minutes=2), 20)]
    sums = forecast.quarter_sums(spark.createDataFrame(rows, SCHEMA), START)
    forecast.train(sums, scratch)
    assert [r["predicted"] for r in forecast.forecast(sums, START, scratch).collect()] == pytest.approx([15.0] * 4)
