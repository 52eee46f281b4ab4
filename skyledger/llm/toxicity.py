"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Features are words, word stems, pairs of neighbouring words and pairs with one word
between, hashed to a fixed number of places. A stem is the beginning of a word, so
that an insult is known in every inflection. A text has a feature once or again: the
second weighs on its own, as some words are only toxic when they pile up. The model
is trained by FTRL-proximal: each weight has its own learning rate, and the L1
term keeps weights at exactly zero until the data outweigh it. What remains is a
short list of places and weights, small enough to send to every task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import LOWER, NOT_ALNUM, map_texts, mix, span_hashes, spans, text_bytes

#: Places that features are hashed to.
PLACES = 1 << 22
#: Bytes at the beginning of a word that make its stem.
STEM = 6
#: Labelled rows that a model is fitted on at most, whatever the size of the corpus.
TRAINING_ROWS = 8_000


class Model(NamedTuple):
    """Places with a weight that is not zero, their weights, and the intercept.

    ``once`` counts for a text that has the feature, ``again`` is added if it recurs.
    """

    place: np.ndarray
    once: np.ndarray
    again: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place of each word, stem, word pair and skip pair, with repeats."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    start, end, text = spans(~NOT_ALNUM[data], bounds)
    word = span_hashes(data, start, end)
    found = [(text, word), (text, mix(span_hashes(data, start, np.minimum(end, start + STEM)) + np.uint64(STEM)))]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        found.append((text[gap:][same], mix(word[:-gap][same] * np.uint64(salt) + word[gap:][same])))
    text, value = (np.concatenate(x) for x in zip(*found))
    return text, (value % np.uint64(PLACES)).astype(np.int64)


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = 8, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 4.0, l2: float = 1.0, seed: int = 7) -> Model:
    """FTRL-proximal over rows of (distinct features, label).

    Feature 2p stands for place p, and 2p + 1 for place p found again.
    """
    z, n = np.zeros(2 * PLACES), np.zeros(2 * PLACES)
    bias_z, bias_n = 0.0, 0.0

    def weight(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            place, label = rows[i]
            zi, ni = z[place], n[place]
            w = weight(zi, ni, l1)
            bias = float(weight(np.float64(bias_z), np.float64(bias_n), 0.0))
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            step = (np.sqrt(ni + gradient**2) - np.sqrt(ni)) / alpha
            z[place] = zi + gradient - step * w
            n[place] = ni + gradient**2
            bias_z += gradient - (np.sqrt(bias_n + gradient**2) - np.sqrt(bias_n)) / alpha * bias
            bias_n += gradient**2
    w = weight(z, n, l1).reshape(PLACES, 2)
    kept = np.flatnonzero(w.any(axis=1))
    return Model(kept, w[kept, 0], w[kept, 1], float(weight(np.float64(bias_z), np.float64(bias_n), 0.0)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, label 0/1) covers.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id, so
    the fit costs the same for every corpus size. Rows without an id or label are
    left out. Without any rows, every text scores 0.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("_label"))
              .where("_id is not null and _label in (0, 1)").groupBy("_id").agg(F.max("_label").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, place = features(batch.column("text"))
        key, count = np.unique(text * PLACES + place, return_counts=True)
        key = np.sort(np.concatenate([2 * key, 2 * key[count > 1] + 1]))
        cuts = np.searchsorted(key, np.arange(1, batch.num_rows) * 2 * PLACES)
        kept = [x.astype(np.int32).tobytes() for x in np.split(key % (2 * PLACES), cuts)]
        return pa.record_batch({"id": batch.column("_id"), "label": batch.column("_label"),
                                "places": pa.array(kept, pa.binary())})

    found = sorted(map_texts(texts.select("_id", "_label", "text"), places, "id long, label int, places binary")
                   .toLocalIterator(), key=lambda r: (r.id, bytes(r.places)))
    if not found:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), -35.0)
    return fit([(np.frombuffer(r.places, np.int32), r.label) for r in found])


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every row.

    Null and empty texts have no features and get the score of the intercept.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        value = scores(batch.column("text"), known.value)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": value,
                                "predicted": (value >= threshold).astype(np.int32)})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work,
                     "doc_id long, score double, predicted int")


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The score of each text from its distinct features."""
    total = np.full(len(texts), model.bias)
    if len(model.place):
        text, place = features(texts)
        at = np.minimum(np.searchsorted(model.place, place), len(model.place) - 1)
        hit = model.place[at] == place
        pair, count = np.unique(text[hit] * len(model.place) + at[hit], return_counts=True)
        own, at = np.divmod(pair, len(model.place))
        total += np.bincount(own, model.once[at] + np.where(count > 1, model.again[at], 0.0), len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(scores(batch.column("text"), known.value) < threshold))

    return map_texts(docs, work, docs.schema)
