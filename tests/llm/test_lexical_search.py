"""Word search against a plain count over every pair of item and document."""

import math
import random
import re

from citystreams.llm import lexical_search

DOCS = "doc_id long, text string, score int, item_id int, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=10):
    counted = [(i, terms_of(t)) for i, t in docs]
    filled, total = sum(bool(t) for _, t in counted), sum(len(t) for _, t in counted)
    out = []
    for item, text in items:
        scores = []
        for i, own in counted:
            score = 0
            for term in terms_of(text):
                if tf := own.count(term):
                    df = sum(term in t for _, t in counted)
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
                    score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * (25 + (75 * len(own) * filled) // total)))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def collection():
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "中文", "A1", "a1", " x"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-", "\n", "_", "  "]) for _ in range(n))
    docs = [(i, text(draw.randrange(1, 80))) for i in range(300)] + [(300, None), (301, ""), (302, "?!"), (303, "w1 " * 50_000)]
    docs += [(400 + i, "same words here w7") for i in range(20)]
    items = [(i, text(draw.randrange(1, 25))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "w7 w7 SAME"), (23, "...")]
    return docs, items


def test_ranking_equals_a_full_count(spark):
    docs, items = collection()
    frame = spark.createDataFrame([(i, t, 0, 0, 0) for i, t in docs], DOCS).repartition(7)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items + items[:2]], "item_id long, text string, doc_id int")
    expected = plain_search(docs, items)
    assert sorted(tuple(r) for r in lexical_search.search(frame, queries).collect()) == expected
    # Several blocks of items give the same ranking.
    size, lexical_search.QUERY_BYTES = lexical_search.QUERY_BYTES, 400
    try:
        assert sorted(tuple(r) for r in lexical_search.search(frame, queries).collect()) == expected
    finally:
        lexical_search.QUERY_BYTES = size


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, 0, 0)], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
    assert lexical_search.search(docs, items).count() == 1
