"""A quality classifier learned from trusted positives and unlabelled text.

The classifier sees a text only through a few statistics of its characters, words
and lines, each cut into ranges with a weight of its own. It is trained with the
non-negative risk of positive-unlabelled learning: the loss of unlabelled texts taken
as negatives, less the part that the positives among them account for, never counts
below zero. The share of positives among unlabelled texts is estimated as well: where a
first classifier scores highest, hardly any negatives are left, so there unlabelled
texts are as frequent as their share of positives makes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.hashing import text_runs, word_hashes
from engagekit.llm.tables import documents

#: Positives and unlabelled texts that the classifier is fitted on at most, each.
FITTED = 20_000
RANGES = 10
STEPS = 600


class Classifier(NamedTuple):
    """``edges`` has a row of range limits for each statistic, ``weights`` one of a weight for each range."""

    edges: np.ndarray
    weights: np.ndarray
    constant: float
    prior: float


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; all are zero for an empty one."""
    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    upper, digit, space = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data <= 32
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    stop = np.isin(data, np.frombuffer(b".,;:!?'-", np.uint8))
    hashes, bounds = word_hashes(data, offsets)
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)
    distinct, top = np.zeros(len(words)), np.zeros(len(words))
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            _, n = np.unique(hashes[a:b], return_counts=True)
            distinct[k], top[k] = len(n), n.max()
    return np.stack([np.log1p(np.diff(offsets)), count(letter) / size, count(upper) / size, count(digit) / size,
                     count(~letter & ~digit & ~space & ~stop) / size, count(stop) / words, count(letter) / words,
                     count(data == 10) / words, distinct / words, top / words], axis=1)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_runs(batch["text"]):
            found = statistics(data, offsets)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], lists], ["doc_id", "statistics"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for each row; a null text counts as empty."""
    return documents(docs).mapInArrow(_described, "doc_id long, statistics array<double>")


def in_ranges(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which range each statistic of each row is in, numbered over all statistics."""
    ranges = edges.shape[1] + 1
    return np.stack([np.searchsorted(e, column, "right") + k * ranges for k, (e, column) in enumerate(zip(edges, x.T))], axis=1)


def _fit(positive: np.ndarray, unlabelled: np.ndarray, n_weights: int, prior: float | None) -> np.ndarray:
    """Weights, the constant last; without a prior, for telling positives from unlabelled rows."""
    weights, speed = np.zeros(n_weights + 1), np.zeros(n_weights + 1)

    def slope(rows: np.ndarray, target: float) -> tuple[np.ndarray, float]:
        """Of the mean logistic loss with all rows taken as ``target``, and that loss."""
        z = weights[rows].sum(axis=1) + weights[-1]
        error = (1 / (1 + np.exp(-z)) - target) / len(rows)
        grown = np.bincount(rows.reshape(-1), np.repeat(error, rows.shape[1]), n_weights)
        return np.append(grown, error.sum()), float(np.logaddexp(0, z if target == 0 else -z).mean())

    for _ in range(STEPS):
        as_positive, _ = slope(positive, 1)
        as_negative, loss_unlabelled = slope(unlabelled, 0)
        if prior is None:
            step = as_positive + as_negative
        else:
            hidden, loss_hidden = slope(positive, 0)
            rest = as_negative - prior * hidden
            # Below zero, the risk of negatives is fitted to chance; then it is led back up.
            step = prior * as_positive + rest if loss_unlabelled >= prior * loss_hidden else -rest
        speed = 0.9 * speed - 0.3 * (step + 1e-4 * weights)
        weights = weights + speed
    return weights


def positive_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled scores, from the scores of positives."""
    limits = np.quantile(positive, np.linspace(0.05, 0.7, 14))
    above = [(unlabelled >= limit).mean() / max((positive >= limit).mean(), 1e-9) for limit in limits]
    return float(np.clip(np.median(above), 0.05, 0.98))


def fitted(positive: np.ndarray, unlabelled: np.ndarray) -> Classifier:
    """A classifier from the statistics of positives and of unlabelled texts."""
    edges = np.quantile(unlabelled, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    p, u = in_ranges(positive, edges), in_ranges(unlabelled, edges)
    n = edges.shape[0] * RANGES
    first = _fit(p, u, n, None)
    prior = positive_share(first[p].sum(axis=1), first[u].sum(axis=1))
    weights = _fit(p, u, n, prior)
    return Classifier(edges, weights[:-1], float(weights[-1]), prior)


def quality_classifier(described: DataFrame, positives: DataFrame) -> Classifier | None:
    """Fit on rows of (doc_id, statistics), those whose doc_id is in ``positives`` being trusted.

    At most FITTED rows of either kind are used, chosen by a hash of the doc_id.
    None without any positives.
    """
    def chosen(rows: DataFrame) -> np.ndarray:
        # Few more than needed pass the filter, however many rows and tasks there are.
        share = 1.1 * FITTED / max(rows.count(), 1)
        if share < 1:
            rows = rows.where(F.xxhash64("doc_id") < int(share * 2**64) - 2**63)
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED)
        return np.array([row["statistics"] for row in rows.select("statistics").collect()])

    positive = chosen(described.join(positives.select("doc_id").distinct(), "doc_id", "left_semi"))
    return fitted(positive, chosen(described)) if len(positive) else None


def _scored(model: Classifier | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(len(batch), 0.5)
            if model and len(batch):
                x = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
                score = 1 / (1 + np.exp(-model.weights[in_ranges(x, model.edges)].sum(axis=1) - model.constant))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])
    return scored


def quality_scores(described: DataFrame, model: Classifier | None) -> DataFrame:
    """(doc_id, score) for each row of (doc_id, statistics): the chance of good quality, 0.5 without a model."""
    return described.select("doc_id", "statistics").mapInArrow(_scored(model), "doc_id long, score double")
