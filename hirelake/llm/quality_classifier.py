"""Quality classifier by co-training on two views of a document.

One logistic classifier sees the text's content (frequencies of neighbouring
bytes and how often words repeat), the other what surrounds it (source, language
and layout). In each round both label the documents they are surest of, and each
trains on the other's labels as well as the true ones. Both are calibrated on
labelled documents kept aside, and their log odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.texts import blocks, distinct, mix, shingles, utf8, words

CONTENT_SIZE = 256
CONTEXT_SIZE = 64
#: Labelled documents used for training, and as many unlabelled ones, about.
SAMPLE_DOCUMENTS = 6000
ROUNDS = 4
#: Share of the unlabelled documents that each classifier labels in a round.
CONFIDENT_SHARE = 0.1


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First document, number of documents, and both views' features, block by block."""
    data, offsets = utf8(batch.column("text"))
    names = [[hash_name(v) for v in batch.column(c).to_pylist()] for c in ("source", "lang")]
    for first, last in blocks(offsets):
        at = offsets[first : last + 1]
        part, at, n = data[at[0] : at[-1]], at - at[0], last - first
        sizes = np.diff(at)
        owner = np.repeat(np.arange(n), sizes)
        length = np.maximum(1, sizes)
        content = np.zeros((n, CONTENT_SIZE))
        if len(part) > 1:
            same = owner[1:] == owner[:-1]
            pair = (part[:-1].astype(np.int64) * 31 + part[1:].astype(np.int64) * 7) % (CONTENT_SIZE - 2)
            content[:, 2:] = np.bincount((owner[1:] * (CONTENT_SIZE - 2) + pair)[same], minlength=n * (CONTENT_SIZE - 2)).reshape(n, -1)
        content[:, 2:] = np.sqrt(content[:, 2:] / length[:, None])
        found, starts = words(part, at)
        counts = np.maximum(1, np.diff(starts))
        for column, size in enumerate((1, 3)):
            content[:, column] = np.bincount(distinct(*shingles(found, starts, size))[1], minlength=n) / counts
        context = np.zeros((n, CONTEXT_SIZE))
        rows = np.arange(n)
        for column, values in enumerate(names):
            context[rows, 8 + 28 * column + np.array(values[first:last]) % 28] = 1
        lines = np.bincount(owner[part == 10], minlength=n) + 1
        context[:, 0] = np.log1p(sizes) / 10
        context[:, 1] = np.log1p(lines) / 5
        context[:, 2] = np.log1p(sizes / lines) / 10
        context[:, 3] = np.bincount(owner[(part >= 65) & (part <= 90)], minlength=n) / length
        context[:, 4] = np.bincount(owner[(part > 32) & (part < 48)], minlength=n) / length
        context[:, 5] = np.log1p(sizes / counts) / 5
        context[:, 6] = np.bincount(owner[part >= 123], minlength=n) / length
        context[:, 7] = sizes == 0
        yield first, n, content, context


def hash_name(name: str | None) -> int:
    """Equal on every machine for equal names."""
    value = 0 if name is None else 1
    for byte in (name or "").encode():
        value = (value * 257 + byte + 1) % 1_000_003
    return value


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, n, content, context in _features(batch):
            both = np.hstack([content, context]).astype(np.float32)
            yield pa.record_batch({
                "quality": batch.column("quality").slice(first, n),
                "features": pa.ListArray.from_arrays(np.arange(0, both.size + 1, both.shape[1], dtype=np.int32), both.ravel())})


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


@dataclass
class Model:
    """Weights of both views, and the calibration that combines their log odds."""

    views: list[np.ndarray]
    calibration: np.ndarray

    def score(self, content: np.ndarray, context: np.ndarray) -> np.ndarray:
        odds = np.column_stack([_odds(v, w) for v, w in zip((content, context), self.views)])
        return 1 / (1 + np.exp(-_odds(odds, self.calibration)))


def co_train(labelled: tuple[np.ndarray, np.ndarray], labels: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray],
             rounds: int = ROUNDS, confident_share: float = CONFIDENT_SHARE) -> Model:
    """Train both views on ``labels`` and on each other's surest guesses; every fifth labelled row is kept for calibration."""
    aside = np.arange(len(labels)) % 5 == 0
    views = [fit(v[~aside], labels[~aside]) for v in labelled]
    guesses = np.full((2, len(unlabelled[0])), np.nan)
    for _ in range(rounds if len(unlabelled[0]) else 0):
        for view in (0, 1):
            odds = _odds(unlabelled[view], views[view])
            odds[~np.isnan(guesses[view])] = 0
            quota = int(confident_share * len(odds))
            share = labels[~aside].mean()
            high, low = int(quota * share), int(quota * (1 - share))
            order = np.argsort(odds, kind="stable")
            sure_low, sure_high = order[:low], order[len(order) - high :]
            guesses[view, sure_low[odds[sure_low] < -1]] = 0
            guesses[view, sure_high[odds[sure_high] > 1]] = 1
        for view in (0, 1):
            given = guesses[1 - view]
            known = ~np.isnan(given)
            views[view] = fit(np.vstack([labelled[view][~aside], unlabelled[view][known]]),
                              np.concatenate([labels[~aside], given[known]]))
    odds = np.column_stack([_odds(v[aside], w) for v, w in zip(labelled, views)])
    return Model(views, fit(odds, labels[aside]))


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model | None:
    """A model from ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality 0 or 1); None without both labels.

    About ``sample_documents`` labelled and as many unlabelled documents, chosen by a hash of
    their number, are used. A document with several labels counts with the lowest, and of several
    rows with one number the first by text counts.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left")
    counts = ids.agg(F.count("quality"), F.count("*") - F.count("quality")).first()
    size = F.when(F.col("quality").isNotNull(), F.lit(counts[0])).otherwise(F.lit(counts[1]))
    chosen = ids.where(F.pmod(F.xxhash64("doc_id"), size) < sample_documents)
    sample = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(
        F.min(F.struct("text", "source", "lang")).alias("row")).select("row.*", "quality")
    rows = sample.mapInArrow(_sample_features, "quality long, features array<float>").toArrow()
    quality = rows.column("quality").to_numpy(zero_copy_only=False).astype(float)
    if not {0.0, 1.0} <= set(quality[~np.isnan(quality)]):
        return None
    features = np.array(rows.column("features").combine_chunks().flatten(), np.float64).reshape(len(quality), -1)
    order = np.lexsort(np.column_stack([features[:, :8], features[:, CONTENT_SIZE : CONTENT_SIZE + 8]]).T)
    features, quality = features[order], quality[order]
    has = ~np.isnan(quality)
    views = lambda rows: (features[rows][:, :CONTENT_SIZE], features[rows][:, CONTENT_SIZE:])
    return co_train(views(has), quality[has], views(~has))


def _score(model: Model | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, content, context in _features(batch):
                value = np.full(n, 0.5) if model is None else model.score(content, context)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, n), "score": value, "kept": value >= 0.5})
    return score


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, score (probability of good quality) and kept (at least 0.5) of every row of ``docs``.

    Reads doc_id, text, source and lang. Null texts count as empty; null sources and languages are
    values of their own. Without a model every score is 0.5. Repeated rows get equal scores.
    """
    return docs.select("doc_id", "text", "source", "lang").mapInArrow(
        _score(model), "doc_id long, score double, kept boolean")
