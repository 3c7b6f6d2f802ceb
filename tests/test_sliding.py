"""Sliding windows against a brute-force copy into every window, on random
readings (made up for the test), for several time-block sizes."""

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest

from citystreams.operators import sliding

T0 = dt.datetime(2024, 1, 1)


def brute_integer_means(rows, size, slide):
    acc = defaultdict(lambda: [0, 0, 0])
    for key, t, value in rows:
        b = int(t // slide)
        for m in range(b + 1, b + size // slide + 1):
            a = acc[(key, m * slide)]
            a[0] += value or 0
            a[1] += 1
            a[2] += value is not None
    out = {}
    for (key, e), (s, c, nv) in acc.items():
        if nv:
            q = abs(s) // c
            out[(key, e)] = float(q if s >= 0 else -q)
    return out


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        key = rng.choice(["A", "B", "c", None])
        t = rng.uniform(0, 3000) if rng.random() < 0.9 else rng.choice([0.0, 10.0, 299.999999, 300.0])
        value = None if rng.random() < 0.2 else rng.randint(-50, 5000)
        rows.append((key, round(t, 6), value))
    return rows


@pytest.mark.parametrize("size,slide,block", [(300, 10, 3600), (300, 1, 3600), (300, 1, 7), (60, 20, 1)])
def test_integer_means_equal_brute_force(spark, readings, size, slide, block):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t), v) for k, t, v in readings],
                               "codigo string, arrival_ts timestamp, intensity bigint")
    got = {(r["codigo"], int((r["window_end"] - T0).total_seconds())): r["mean"]
           for r in sliding.sliding_integer_mean(df, ["codigo"], size, slide, block).collect()}
    t0 = (T0 - dt.datetime(1970, 1, 1)).total_seconds()
    expected = {(k, int(e - t0)): v for (k, e), v in
                brute_integer_means([(k, t + t0, v) for k, t, v in readings], size, slide).items()}
    assert got == expected


@pytest.mark.parametrize("block", [3600, 5])
def test_average_equals_brute_force(spark, readings, block):
    values = [(k, T0 + dt.timedelta(seconds=int(t) + 1), float(v)) for k, t, v in readings if v is not None]
    df = spark.createDataFrame(values, "estacion string, window_end timestamp, mean double")
    got = {(r["estacion"], r["window_end"]): r["mean"]
           for r in sliding.sliding_average(df, ["estacion"], 300, 1, block).collect()}
    acc = defaultdict(list)
    for k, e, v in values:
        for f in range(300):
            acc[(k, e + dt.timedelta(seconds=f))].append(v)
    expected = {key: sum(vs) / len(vs) for key, vs in acc.items()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)
