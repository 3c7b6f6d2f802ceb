"""Reports on traffic, bikes, buses and posts against plain loops over the
decoded rows of real tables."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from citystreams import schemas
from citystreams.plans import congestion, mobility, records
from citystreams.plans.feeds import FeedTables
from citystreams.sources import topics

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return str(data_root / request.param)


def seconds(moment):
    return moment.replace(tzinfo=UTC).timestamp()


# --- congestion ------------------------------------------------------------

def episodes_by_hand(levels, pause=300):
    """(feed, codigo, start, end, readings, mean) from rows in time order."""
    sensors = defaultdict(lambda: defaultdict(list))
    for r in levels:
        sensors[r["feed"], r["codigo"]][r["arrival_ts"]].append((r["nivelServicio"] in ("2", "3"), r["intensity"]))
    out = []
    for key, instants in sensors.items():
        run = []
        for at in sorted(instants):
            jammed = any(c for c, _ in instants[at])
            if run and (not jammed or (at - run[-1][0]).total_seconds() > pause):
                out.append((key, run))
                run = []
            if jammed:
                run.append((at, instants[at]))
        if run:
            out.append((key, run))
    rows = set()
    for key, run in out:
        values = [v for _, own in run for _, v in own]
        known = [v for v in values if v is not None]
        rows.add((*key, run[0][0], run[-1][0], len(values), round(sum(known) / len(known), 6) if known else None))
    return rows


def rounded(rows):
    return {(*tuple(r)[:5], None if r["mean_intensity"] is None else round(r["mean_intensity"], 6)) for r in rows}


def test_congestion_episodes_equal_a_walk_through_time(spark, folder):
    levels = congestion.service_levels(FeedTables(spark, folder))
    got = congestion.traffic_congestion_episodes(spark, folder)
    assert got.columns == ["feed", "codigo", "started_at", "ended_at", "readings", "mean_intensity", "nombre", "Xcoord", "Ycoord"]
    got = got.collect()
    expected = episodes_by_hand(levels.collect())
    assert len(got) == len(expected) > 0 and rounded(got) == expected


@pytest.mark.parametrize("block", [400, 3600])
def test_episodes_that_cross_hours_stay_whole(spark, monkeypatch, block):
    monkeypatch.setattr(congestion, "BLOCK_S", block)
    start = dt.datetime(2024, 1, 1)
    jams = "2" * 40 + "0" + "3" * 60 + "12" * 30
    rows = [("urban", "A", start + dt.timedelta(seconds=170 * i), level, i) for i, level in enumerate(jams)]
    rows += [("urban", "A", rows[50][2], "0", None), ("urban", "B", start, "2", None), ("urban", "B", start + dt.timedelta(seconds=301), "2", 4)]
    levels = spark.createDataFrame(rows, "feed string, codigo string, arrival_ts timestamp, nivelServicio string, intensity long")
    assert rounded(congestion.congestion_episodes(levels).collect()) == episodes_by_hand(levels.collect())


# --- bikes and buses ---------------------------------------------------------

def local_time(text):
    for form, pattern in ((r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"), (r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", "%d/%m/%Y %H:%M:%S")):
        if re.fullmatch(form, text or "", re.ASCII):
            try:
                return int(seconds(dt.datetime.strptime(text, pattern))) - 3600
            except ValueError:
                return None


def bikes_by_hand(rows):
    stations = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r["arrival_ts"], r["kafka_partition"], r["kafka_offset"])):
        at = local_time(r["timestamp"])
        if r["id"] is not None and at is not None and all(re.fullmatch("[0-9]+", r[c] or "") for c in ("dock_bikes", "free_bases")):
            stations[r["id"]].setdefault(at, (int(r["dock_bikes"]), int(r["free_bases"])))
    held = defaultdict(lambda: [0, 0, 0, 0])
    for station, own in stations.items():
        times = sorted(own)
        for at, following in zip(times, times[1:]):
            bikes, bases = own[at]
            for second in range(at, min(following, at + 3600)):
                cell = held[station, second // 3600]
                for i, v in enumerate((1, bikes == 0, bases == 0, bikes)):
                    cell[i] += v
    return {k: (known, empty, full, round(total / known, 6)) for k, (known, empty, full, total) in held.items()}


def test_bike_availability_equals_a_count_by_seconds(spark, folder):
    from citystreams.functions import decoders
    rows = decoders.BIKE.records(FeedTables(spark, folder).messages(schemas.BIKE_TOPIC)).collect()
    got = {(r["id"], int(seconds(r["hour"])) // 3600): (r["known_seconds"], r["empty_seconds"], r["full_seconds"], round(r["mean_bikes"], 6))
           for r in mobility.bike_availability_report(spark, folder).collect()}
    assert got == bikes_by_hand(rows) and got


def test_snapshots_hold_an_hour_at_most(spark):
    times = [0, 10, 3000, 3600, 9000, 30000, 30001]
    frame = spark.createDataFrame([("1", t, 1.0, 1.0) for t in times], "id string, at long, bikes double, bases double")
    got = {r["at"]: r["until"] for r in mobility.held_snapshots(frame).collect()}
    assert got == {0: 10, 10: 3000, 3000: 3600, 3600: 7200, 9000: 12600, 30000: 30001, 30001: 30001}


def test_bus_waits_equal_sorted_lists(spark, folder):
    from citystreams.functions import decoders
    raw = topics.as_message_frame(spark.read.parquet(topics.table_path(folder, schemas.BUS_TOPIC))).distinct()
    first = {}
    for r in decoders.BUS.checked(raw).where("reason is null").collect():
        if r["value"] not in first or r["arrival_ts"] < first[r["value"]]["arrival_ts"]:
            first[r["value"]] = r
    waits = defaultdict(list)
    for r in first.values():
        if r["idStop"] is None:
            continue
        lines = {s["Label"] for s in r["StopLine"]} | {e["idLine"] for e in r["ArriveEstimation"]}
        for line in lines - {None}:
            own = [int(e["TimeLeftBus"]) for e in r["ArriveEstimation"] if e["idLine"] == line
                   and re.fullmatch("[0-9]+", e["TimeLeftBus"] or "") and e["TimeLeftBus"] != "999999"]
            waits[r["idStop"], line, int(seconds(r["arrival_ts"])) // 3600].append(min(own, default=None))
    expected = {}
    for key, own in waits.items():
        known = sorted(w for w in own if w is not None)
        pick = lambda share: known[math.ceil(share * len(known) / 10) - 1] if known else None
        expected[key] = (len(own), len(own) - len(known), pick(5), pick(9), known[-1] if known else None)
    got = {(r["idStop"], r["idLine"], int(seconds(r["hour"])) // 3600): tuple(r)[3:] for r in mobility.bus_waiting_times(spark, folder).collect()}
    assert got == expected and got


# --- positions ---------------------------------------------------------------

def usgs_utm(latitude, longitude):
    """The older power series for zone 30, good to a centimetre."""
    a, e2, k = 6378137.0, 0.00669437999014, 0.9996
    p, lam = math.radians(latitude), math.radians(longitude + 3)
    ep = e2 / (1 - e2)
    n, t, c, x = a / math.sqrt(1 - e2 * math.sin(p) ** 2), math.tan(p) ** 2, ep * math.cos(p) ** 2, math.cos(p) * lam
    m = a * ((1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * p - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * p)
             + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * p) - 35 * e2**3 / 3072 * math.sin(6 * p))
    east = k * n * (x + (1 - t + c) * x**3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep) * x**5 / 120) + 500000
    north = k * (m + n * math.tan(p) * (x * x / 2 + (5 - t + 9 * c + 4 * c * c) * x**4 / 24 + (61 - 58 * t + t * t + 600 * c - 330 * ep) * x**6 / 720))
    return east, north


def first_rows(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: r["ordinal"]):
        if None not in (k := tuple(r[c] for c in key)):
            out.setdefault(k, r)
    return out


def plain(text):
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text or "") else None
