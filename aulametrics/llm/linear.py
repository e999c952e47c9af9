"""A linear classifier over hashed indicators, trained by dual coordinate descent.

Indicators are scaled by class log-count ratios before the fit (the naive Bayes
support vector machine). Training reads a bounded sample of labelled rows;
scoring is a sum of weights and runs where the documents are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.llm.words import in_pieces

BITS = 20  # the indicators' numbers go up to 2 to this power

#: From a column of texts: for every indicator that a text has, once, the text's row and the indicator's number.
Indicators = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def once(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes cut to ``BITS`` bits, each row's repeats removed, in row order."""
    cut = hashes >> np.uint64(64 - BITS)
    both = np.sort(pd.unique(rows.astype(np.uint64) << np.uint64(BITS) | cut))
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int64)


@dataclass
class Model:
    """``weights`` by indicator; the logistic of ``slope * margin + shift`` is the probability of label 1."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, n: int, rows: np.ndarray, indicators: np.ndarray) -> np.ndarray:
        margins = np.bincount(rows, self.weights[indicators], minlength=n) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def train(labels: np.ndarray, bounds: np.ndarray, indicators: np.ndarray, cost: float = 1.0, epochs: int = 5) -> Model:
    """Fit on rows whose indicators are ``indicators[bounds[i]:bounds[i + 1]]``.

    Scales each indicator by the log ratio of its smoothed shares in the two
    classes, then minimises the hinge loss by coordinate descent in the dual:
    one row's multiplier at a time, in a fixed shuffled order.
    """
    size = 1 << BITS
    rows = np.repeat(np.arange(len(labels)), np.diff(bounds))
    positive = labels[rows] == 1
    ups, downs = np.bincount(indicators[positive], minlength=size) + 1.0, np.bincount(indicators[~positive], minlength=size) + 1.0
    ratio = np.log((ups / ups.sum()) / (downs / downs.sum()))
    ratio[(ups + downs) < 5] = 0  # seen in fewer than three rows
    signs, weights, bias = np.where(labels == 1, 1.0, -1.0), np.zeros(size), 0.0
    values = ratio[indicators]
    norms = np.sqrt(np.maximum(np.bincount(rows, values**2, minlength=len(labels)), 1e-12))
    square, held = 2.0, np.zeros(len(labels))  # each row has length 1, and the bias counts as one more indicator
    order = np.random.default_rng(11)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            own = slice(bounds[i], bounds[i + 1])
            x = values[own] / norms[i]
            gradient = signs[i] * (weights[indicators[own]] @ x + bias) - 1
            moved = min(max(held[i] - gradient / square, 0.0), cost) - held[i]
            if moved:
                held[i] += moved
                weights[indicators[own]] += moved * signs[i] * x
                bias += moved * signs[i]
    weights *= ratio  # so that a plain indicator can be looked up; rows are not scaled to length 1 any more
    margins = np.bincount(rows, weights[indicators], minlength=len(labels)) + bias
    return Model(weights.astype(np.float32), bias, *calibrate(margins, labels))


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 60) -> tuple[float, float]:
    """Slope and shift of the logistic that best gives the labels, by Newton's method with Platt's softened targets."""
    ones = max(int((labels == 1).sum()), 0)
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    scale = max(float(np.abs(margins).mean()), 1e-9) if len(margins) else 1.0
    x = np.stack([margins / scale, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (p - target) + 1e-6 * found)
        found = found - np.clip(step, -2, 2)
    return float(found[0] / scale), float(found[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, may_learn: Column, rows: int) -> DataFrame:
    """(``label``, ``text``) of at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are passed over; an id labelled both ways counts as 1.
    """
    chosen = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(may_learn & F.col("label").isin(0, 1))
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("label", "text", "doc_id")


def fit(sample: DataFrame, indicators: Indicators) -> Model:
    """Extract the sample's indicators on the executors and train on the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rows, found = indicators(batch.column("text"))
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.string()), "label": batch.column("label"),
                "found": pa.array([found[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    rows = sorted(tuple(r) for r in sample.mapInArrow(extract, "doc_id string, label int, found binary").collect())
    if len({r[1] for r in rows}) < 2:
        share = rows[0][1] if rows else 0
        return Model(np.zeros(1 << BITS, dtype=np.float32), 0.0, 1.0, 3.0 if share else -3.0)
    found = [np.frombuffer(r[2], dtype="<i4") for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
    return train(np.array([r[1] for r in rows]), bounds, np.concatenate(found).astype(np.int64))


def score(docs: DataFrame, model: Model, indicators: Indicators) -> DataFrame:
    """(``doc_id``, ``score``) of every document."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            scores = model.value.score(len(batch), *indicators(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
