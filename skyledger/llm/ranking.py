"""Document quality by pairwise ranking.

A Bradley-Terry model gives every text a score such that the better of two texts is
preferred with a probability that grows with the difference of their scores. It is
learned from all pairs of a good and a bad labelled text, by exponential loss on the
differences: exp(bad - good), summed over all pairs, is the product of one sum over
the bad texts and one over the good ones, so each pass reads every text once. The
scores only rank, so the line between good and bad is a quantile: as large a share of
the labelled texts falls below it as is labelled bad.

Features describe the form of a text (signs, capitals, repetition, length of words
and lines), not its words, so that they hold for every language and subject.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import LOWER, SPACES, map_texts, mix, span_hashes, spans, text_bytes, write_table

#: Steps that each measure is cut into, at quantiles of the labelled texts.
STEPS = 12
#: What squared weights cost, against the mean loss of a pair.
PENALTY = 1 / 30_000
#: Passes over the labelled texts at most; some 12 are needed.
PASSES = 40
#: Weights are multiples of 1 / GRAIN, so that equal scores can be counted.
GRAIN = 1024
#: The score of a text on the line between good and bad.
LINE = 0.3

_UPPER, _DIGIT, _SIGN = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_UPPER[0x41:0x5B] = _DIGIT[0x30:0x3A] = True
_SIGN[list(b"#*$%&|<>=_~^@{}[]\\/+")] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


class Model(NamedTuple):
    """Levels that end the steps of each measure, the weight of every step, and the score on the line."""

    cuts: np.ndarray
    weights: np.ndarray
    line: float


def _again(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """For each text, how many of its values are equal to another one of it."""
    key = mix(value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    return np.bincount(text[first], count - 1, n)


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text; a null text is empty."""
    data, bounds = text_bytes(texts)
    n = len(texts)
    size = np.diff(bounds)
    start, end, text = spans(~SPACES[data], bounds)
    words = np.bincount(text, minlength=n)
    word = span_hashes(LOWER[data], start, end)
    line_start, line_end, line_text = spans(data != 0x0A, bounds)
    lines = np.bincount(line_text, minlength=n)

    def share(of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(of[data])])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(size, 1)

    near = (text[1:] == text[:-1])
    three = (text[2:] == text[:-2])
    phrase = mix(mix(word[:-2] * np.uint64(3) + word[1:-1]) + word[2:])[three]
    per_word = lambda value: value / np.maximum(words, 1)
    return np.column_stack([
        np.log1p(words),
        share(_SIGN), share(_UPPER), share(_DIGIT), share(_STOPS),
        per_word(size),
        per_word(_again(text, word, n)) / np.log2(words + 2),
        per_word(np.bincount(text[1:][near], word[1:][near] == word[:-1][near], n)),
        per_word(_again(text[2:][three], phrase, n)),
        _again(line_text, span_hashes(data, line_start, line_end), n) / np.maximum(lines, 1),
        per_word(lines),
    ])


def _levels(found: np.ndarray) -> np.ndarray:
    """Measures as whole numbers in the same order, 512 for each doubling."""
    return found.astype(np.float32).view(np.int32) >> 14


def _steps(found: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The number of the step that each measure of each text falls into."""
    return np.stack([np.searchsorted(c, f, side="left") for c, f in zip(cuts, _levels(found).T)], axis=1)


def _sums(steps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[np.arange(steps.shape[1]), steps].sum(axis=1)


def _found(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("found").flatten().to_numpy().reshape(batch.num_rows, -1)


def _at_ranks(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], ranks: np.ndarray) -> np.ndarray:
    """For each column of whole numbers that ``values`` makes of the measures, those at ``ranks`` among all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(values(_found(batch)).T):
                value, n = np.unique(column, return_counts=True)
                yield pa.record_batch({"i": np.full(len(value), i, np.int32), "value": value.astype(np.int64), "n": n})

    counts = rows.mapInArrow(count, "i int, value long, n long").groupBy("i", "value").agg(F.sum("n").alias("n")).toArrow()
    which, value, n = (counts.column(c).to_numpy() for c in ("i", "value", "n"))
    order = np.lexsort((value, which))
    which, value, n = which[order], value[order], n[order]
    return np.stack([value[which == i][np.searchsorted(np.cumsum(n[which == i]), ranks, side="right")]
                     for i in range(which.max() + 1)])


def _class_sums(rows: DataFrame, cuts: np.ndarray, weights: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For bad and for good texts, each weighing exp(score) or exp(-score): their weight,
    how often each step occurs, and how often each two steps occur together."""
    size = weights.size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            steps, label = _steps(_found(batch), cuts), batch.column("label").to_numpy()
            has = np.zeros((len(steps), size))
            has[np.arange(len(steps))[:, None], steps + np.arange(len(cuts)) * STEPS] = 1
            weigh = np.exp(np.where(label == 1, -1, 1) * _sums(steps, weights))
            for kind in (0, 1):
                own, w = has[label == kind], weigh[label == kind]
                total[kind] += np.concatenate([[w.sum()], w @ own, ((own.T * w) @ own).ravel()])
        yield pa.record_batch({"total": pa.array([total.ravel()], pa.list_(pa.float64()))})

    parts = rows.mapInArrow(add, "total array<double>").toArrow().column("total").combine_chunks().flatten().to_numpy()
    return [(t[0], t[1:size + 1], t[size + 1:].reshape(size, size)) for t in parts.reshape(-1, 2, 1 + size + size * size).sum(axis=0)]


def fit(rows: DataFrame, penalty: float = PENALTY) -> Model:
    """Learn from all ``rows`` (label 0/1, found: measures). Without both kinds of text, all score alike and pass."""
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    bad, good = sizes.get(0, 0), sizes.get(1, 0)
    width = measures(pa.array([""])).shape[1]
    weights = np.zeros((width, STEPS))
    if not bad or not good:
        return Model(np.zeros((width, STEPS - 1), np.int64), weights, 0.0)
    cuts = _at_ranks(rows, _levels, np.arange(1, STEPS) * (bad + good - 1) // STEPS)
    least, last = np.inf, weights
    for _ in range(PASSES):  # Newton steps on the mean loss of all pairs
        (low, low_has, low_both), (high, high_has, high_both) = _class_sums(rows, cuts, weights)
        pair = low / bad * high / good
        loss = pair + penalty / 2 * (weights**2).sum()
        if loss > least:  # too long a step
            weights = (weights + last) / 2
            continue
        low_has, high_has = low_has / low, high_has / high
        slope = pair * (low_has - high_has) + penalty * weights.ravel()
        curve = pair * (low_both / low + high_both / high - np.outer(low_has, high_has) - np.outer(high_has, low_has))
        step = np.linalg.solve(curve + penalty * np.eye(len(slope)), slope).reshape(weights.shape)
        least, last, weights = loss, weights, weights - step
        if np.abs(step).max() < 1e-3:
            break
    grains = np.rint(weights * GRAIN).astype(np.int64)
    below, above = _at_ranks(rows, lambda found: _sums(_steps(found, cuts), grains)[:, None], np.array([bad - 1, bad]))[0] / GRAIN
    return Model(cuts, grains / GRAIN, float(below + (above - below) * good / (bad + good)))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on all texts of ``docs`` that ``labels`` (doc_id, label 0/1) covers.

    Of repeated rows with one id, the one with the smallest measures counts, and the
    larger label. Rows without an id or label are left out. Texts are measured where
    they are, and only their measures are joined with the labels.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"id": batch.column("id"),
                                "found": pa.array(list(measures(batch.column("text"))), pa.list_(pa.float64()))})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    found = map_texts(texts, work, "id long, found array<double>").groupBy("id").agg(F.min("found").alias("found"))
    return fit(write_table(found.join(known, "id").select("label", "found"), "ranking-measures"))


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Score of each text between 0 and 1; LINE for a text on the line between good and bad."""
    above = _sums(_steps(measures(texts), model.cuts), model.weights) - model.line
    value = 1 / (1 + np.exp(-np.clip(above, -35, 35)) * (1 / LINE - 1))
    return np.where(above >= 0, np.maximum(value, LINE), value)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score and predicted (1: good, from LINE on) of every row.

    A null text is scored as an empty one. Repeated rows are returned as often as they come.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        value = scores(batch.column("text"), known.value)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": value,
                                "predicted": (value >= LINE).astype(np.int32)})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, score double, predicted int")
