"""Vector codes against plain loops over every codebook entry."""

import hashlib
import math
import random

import numpy as np

from citystreams.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(rows, dims):
    """The same codes, by comparing every part with every entry."""
    width = dims // 16
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:64]] for p in range(16)]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(2):
        for p in range(16):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(books[p], part(v, p))[1], []).append(part(v, p))
            for i, own in members.items():
                books[p][i] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, label, [nearest(books[p], part(v, p)) for p in range(16)]) for i, v, label in kept]
    by_label = {}
    for _, label, best in found:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in best)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(((i, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), by_label[label], digest)
                   for i, label, best in found), key=str)


def test_codes_equal_a_full_comparison(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, draw.gauss(0, 0.3)]) for _ in range(32)],
             draw.choice([None, 1, 1, 1, 2]), "x", 0) for i in range(300)]
    rows += [rows[3], (None, rows[4][1], 2, None, None), (400, None, 1, None, None), (401, [float("nan")] * 32, 1, None, None),
             (402, [None] + [0.5] * 31, 1, None, None), (403, [float("-inf")] * 32, 1, None, None)]
    # Components as single precision holds them.
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_codes(exact, 32)


def test_few_short_and_missing_vectors(spark):
    rows = [(1, [0.5] * 3, None, None, None), (2, [], None, None, None), (3, [1e30] * 20, 7, None, None)]
    got = {r.vec_id: r for r in vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2, 3} and all(r.error == 0 for r in got.values())
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([(1, None, 2, None, None)], SCHEMA)).count() == 0


def test_nearest_entry_of_wide_points():
    draw = np.random.default_rng(3)
    entries, points = draw.integers(-200, 200, (64, 5)), draw.integers(-400, 400, (2000, 5))
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    found, error = vector_codes.NearestEntry(entries).find(points)
    assert (found == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
