"""The suffix tree's tokens and base scores against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citystreams.llm import storage, suffix_tree

#: Made-up texts: other spaces than ASCII's belong to words, only A-Z are lower-cased.
ODD = [None, "", " \t\n", "One one ONE", "É é x y", "\x0b\x0ca\rb ", "x" * 200_000 + " tail", "tail", "ab ba abab baba"]


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_tokens_equal_split_words():
    texts = pa.array(["left out", *ODD, "left out"]).slice(1, len(ODD))
    found, starts = suffix_tree.tokens(texts)
    expected = [word for text in ODD for word in [*plain_words(text), None]]
    assert len(found) == len(expected)
    assert list(starts) == list(np.cumsum([0] + [len(plain_words(t)) + 1 for t in ODD[:-1]]))
    code = dict(zip(expected, found))
    assert [code[word] for word in expected] == list(found)
    assert len(set(code.values())) == len(code)


def test_base_scores_equal_brute_force(spark, monkeypatch):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = ODD + [" ".join(draw.choices(words, [1 / (i + 1) for i in range(300)], k=draw.randrange(80))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, count string").repartition(3)
    tokens = [[*plain_words(t), None] for t in texts]
    counts = Counter(word for own in tokens[:100] for word in own)
    total, distinct = sum(counts.values()), len(counts)

    def scores() -> dict:
        return {r.doc_id: r for r in suffix_tree.score_documents(docs, docs.where("doc_id < 100")).collect()}

    found = scores()
    assert len(found) == len(texts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (distinct + 1))) for word in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(word in counts for word in own), total)
        assert found[i].base_score == pytest.approx(base)
    # Nothing changes where most entries are looked up in the stored tables.
    monkeypatch.setattr(suffix_tree, "CACHED", 20)
    for i, row in scores().items():
        assert (row.n_known, row.base_score, row.score) == (found[i].n_known, pytest.approx(found[i].base_score), pytest.approx(found[i].score, rel=1e-5))


def test_learning_keeps_its_entries_only(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "shared_path", lambda _, name: f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}")
    docs = spark.createDataFrame([("one two three four five six",)] * 6 + [("one two",)] * 4, "text string")
    tree = suffix_tree.learn(docs)
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["entries"]
    assert tree.entries.where("word = 1").count() == 7 and tree.longest == 9


def test_packed_codes_come_back_by_part():
    codes = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64))
    rows = pa.Table.from_batches([suffix_tree._packed(suffix_tree._ends(codes, 3, 61), {"code": codes})])
    assert rows["part"].to_pylist() == list(range(8))
    assert (suffix_tree._unpacked(rows, "code", np.uint64) == codes).all()
    assert all((np.frombuffer(r["code"], np.uint64) >> np.uint64(61) == r["part"]).all() for r in rows.to_pylist())
