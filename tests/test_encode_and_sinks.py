"""JSON encoding round trips, sink lists, file folders and bulk requests."""

import json
from pathlib import Path

import pytest
from tests.helpers import  messages
from tests.test_decoders import BIKE, BUS, URBAN


def test_resend_report_matches_brute_force(spark):
    import datetime as dt
    from collections import Counter

    from citystreams.plans import quality
    from citystreams.sources import topics
    t0 = dt.datetime(2024, 1, 1)
    # Made-up records: "a" re-sent twice, "b" once, one overlapping re-read of "a".
    rows = [(0, 1, "a", t0), (0, 2, "b", t0), (0, 3, "a", t0 + dt.timedelta(seconds=30)),
            (0, 3, "a", t0 + dt.timedelta(seconds=30)), (1, 1, "a", t0 + dt.timedelta(seconds=90)),
            (1, 2, None, t0), (1, 3, None, t0)]
    frame = topics.distinct_records(spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string, arrival_ts timestamp"))
    got = {r["value"]: (r["records"], r["span_seconds"]) for r in quality.resent_messages(frame, "t").collect()}
    records = Counter(v for (_, _, v, _) in set(rows) if v is not None)
    assert got == {v: (n, 90.0) for v, n in records.items() if n > 1}


@pytest.mark.parametrize("block", [3600, 50])
def test_silent_periods_match_brute_force(spark, block):
    import datetime as dt
    import random

    from citystreams.plans import quality
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up reading times for three sensors, with some long silences.
    rows = [(rng.choice(["urban", "interurban"]), rng.choice(["A", "B", None]),
             t0 + dt.timedelta(seconds=rng.choice([rng.uniform(0, 400), rng.uniform(900, 1000), rng.uniform(2500, 2600)])))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "feed string, codigo string, arrival_ts timestamp")
    order = lambda x: (x[0], x[1] or "", x[2])
    got = sorted(((r["feed"], r["codigo"], int(r["silent_seconds"])) for r in quality.silent_periods(df, 100, block).collect()),
                 key=order)
    by_key = {}
    for feed, code, ts in rows:
        by_key.setdefault((feed, code), set()).add(int((ts - dt.datetime(1970, 1, 1)).total_seconds()))
    expected = []
    for (feed, code), secs in by_key.items():
        secs = sorted(secs)
        expected += [(feed, code, b - a) for a, b in zip(secs, secs[1:]) if b - a > 100]
    assert got == sorted(expected, key=order)
