"""Jams and connected components against plain searches."""

import math
import random

import pytest

from citystreams.operators.components import connected_components
from citystreams.plans import congestion, jams
from citystreams.plans.feeds import FeedTables
from tests.test_city_reports import plain


def groups_by_hand(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_equal_a_union_of_links(spark):
    draw = random.Random(9)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(150)]
    links += [(i, i + 1) for i in range(1000, 1080)] + [(2000, i) for i in range(2001, 2100)] + [(5000, 5000)]
    expected = groups_by_hand({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected) and {r["node"]: r["component"] for r in got} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("name, reach_m", [("odd", 250), ("sf0.001", 4000)])
def test_jams_equal_a_comparison_of_all_episodes(spark, data_root, name, reach_m):
    folder = str(data_root / name)
    rows = congestion.located_episodes(FeedTables(spark, folder)).collect()
    place = lambda r: (plain(r["Xcoord"]), plain(r["Ycoord"])) if r["matched"] else (None, None)
    key = lambda r: (r["started_at"], r["feed"], r["codigo"])
    links = []
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if (a["started_at"] <= b["ended_at"] and b["started_at"] <= a["ended_at"] and None not in (*place(a), *place(b))
                    and (a["feed"], a["codigo"]) != (b["feed"], b["codigo"]) and math.dist(place(a), place(b)) <= reach_m):
                links.append((key(a), key(b)))
    groups = {}
    for node, first in groups_by_hand([key(r) for r in rows], links).items():
        groups.setdefault(first, []).append(node)
    by_key = {key(r): r for r in rows}
    expected = set()
    for first, own in groups.items():
        own = [by_key[n] for n in own]
        reach = max(math.dist(place(by_key[first]), place(r)) for r in own) if len(own) > 1 else 0.0
        expected.add((first[1], first[2], first[0], max(r["ended_at"] for r in own), by_key[first]["nombre"],
                      len({(r["feed"], r["codigo"]) for r in own}), sum(r["readings"] for r in own), round(reach, 6)))
    got = jams.traffic_jam_spread(spark, folder, reach_m).collect()
    assert len(got) == len(expected) > 0
    assert {(*tuple(r)[:7], round(r["reach"], 6)) for r in got} == expected
    assert links


def test_links_do_not_grow_with_the_pairs_of_crowded_sensors(spark):
    rows = [(f"{i:03d}", 10.0 + i % 2 * 200, 10.0, 1000 + i, 5000) for i in range(200)]
    frame = spark.createDataFrame(rows, "episode string, x double, y double, s long, e long")
    links = jams.linked_clumps(jams.clumps(frame, 250.0), 250.0)
    assert [tuple(sorted(r)) for r in links.collect()] == [("000", "001")]
