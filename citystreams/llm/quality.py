"""A text quality classifier: a linear machine on class-weighted n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hash buckets of the n-grams of three bytes.
BUCKETS = 1 << 18
#: Labelled documents that the model is fitted on, at most.
EXAMPLES = 4000


class TrigramSets:
    """The distinct hashed byte trigrams of a text."""

    def __init__(self):
        self.last = np.zeros(BUCKETS, np.int64)

    def __call__(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if len(raw) < 3:
            return np.zeros(0, np.uint32)
        mixed = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
        grams = mixed >> np.uint32(14)
        places = np.arange(len(grams))
        self.last[grams] = places
        return grams[self.last[grams] == places]


@dataclass
class Model:
    """Weights by bucket, the bias, and the slope and shift of the logistic
    curve that turns a margin into a score."""
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum()) / max(1.0, len(grams)) ** 0.5 + self.bias

    def score(self, grams: np.ndarray) -> float:
        return 1 / (1 + float(np.exp(-np.clip(self.slope * self.margin(grams) + self.shift, -30, 30))))


def fit(examples: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0, rounds: int = 20) -> Model:
    """Scale each n-gram's indicator by the log ratio of its shares in the two
    classes, then fit a hinge-loss linear model by dual coordinate descent.

    With one class only, or no examples, every text gets that class (or 0.5)."""
    good = labels.astype(bool)
    if not len(labels) or good.all() or not good.any():
        shift = 0.0 if not len(labels) else 5.0 if good.all() else -5.0
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, shift)
    counts = [np.ones(BUCKETS), np.ones(BUCKETS)]
    for grams, label in zip(examples, good):
        counts[int(label)][grams] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[grams] / max(1, len(grams)) ** 0.5 for grams in examples]
    squares = np.array([v @ v + 1 for v in values])
    sign = np.where(good, 1.0, -1.0)
    limit = penalty * len(sign) / (2 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(sign))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(sign)):
            gradient = sign[i] * (weights[examples[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), limit[i])
            if new != alpha[i]:
                change = (new - alpha[i]) * sign[i]
                weights[examples[i]] += change * values[i]
                bias += change
                alpha[i] = new
    margins = np.array([weights[g] @ v + bias for g, v in zip(examples, values)])
    return Model((weights * ratio).astype(np.float32), bias, *_logistic(margins, good))


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps on softened labels."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Fit on at most ``examples`` of the labelled documents, picked by a hash
    of their ids. ``labels`` has doc_id and ``label`` (0 or 1); rows with nulls
    are passed over. Only the sample's hashed n-grams reach the driver."""
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = TrigramSets()
        for batch in batches:
            found = [grams(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(found, pa.binary())],
                                             names=["label", "grams"])

    rows = sample.mapInArrow(extract, "label int, grams binary").collect()
    return fit([np.frombuffer(row.grams, np.uint32) for row in rows], np.array([row.label for row in rows]))


def with_score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``quality_score`` from 0 to 1 to every row, from its whole text.

    A null, empty or very short text has no n-grams and gets the score of the
    bias alone. All columns but one of that name pass through unchanged."""
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most BUCKETS weights
    schema = T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, fitted = TrigramSets(), shared.value
        for batch in batches:
            scores = [fitted.score(grams(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)
