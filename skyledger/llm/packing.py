"""Packing of tokenized examples into training sequences of a fixed length.

This is vector bin packing: each piece of an example takes tokens, one segment
and loss-bearing tokens, and a sequence has a limit on each. The next piece of a
sequence is the one whose needs have the largest dot product with what is left
in it. Only when no whole piece comes close to filling the sequence is one cut.

Every task packs its own rows and holds a bounded number of waiting pieces, so
there is no shuffle, and at most one sequence per task is left short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import slices, text_bytes
from skyledger.llm.vocabulary import WordIds, word_encoder

#: Pieces that a task holds before it packs half of them.
WAITING = 2048
#: Tokens of padding that are accepted before a piece is cut.
SLACK = 8
SCHEMA = ("doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
          "sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    loss_from: int  # loss-bearing are the ids of the example from here on
    doc_tokens: int

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, max(0, self.start + len(self.ids) - max(self.start, self.loss_from))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def sequences(waiting: list[Piece], limits: tuple[int, int, int], keep: int) -> Iterator[list[Piece]]:
    """Fill one sequence after another until at most ``keep`` pieces wait; edits ``waiting``."""
    limit = np.array(limits, float)
    needs = np.array([p.needs() for p in waiting], float).reshape(-1, 3) / limit
    free = np.ones(len(waiting), bool)
    while free.sum() > keep:
        left, chosen = np.ones(3), []
        weight = needs[free].mean(axis=0)
        while True:
            value = np.where(free & (needs <= left + 1e-9).all(axis=1), needs @ (weight * left), -1.0)
            best = int(value.argmax())
            if value[best] < 0:
                break
            chosen.append(waiting[best])
            free[best] = False
            left = left - needs[best]
        gap = round(left[0] * limits[0])
        if gap > SLACK and round(left[1] * limits[1]) >= 1 and free.any():
            longest = int(np.where(free, needs[:, 0], -1.0).argmax())
            piece, spare_loss = waiting[longest], round(left[2] * limits[2])
            gap = min(gap, max(0, piece.loss_from - piece.start) + spare_loss, len(piece.ids) - 1)
            if gap > 0:
                part, waiting[longest] = piece.cut(gap)
                needs[longest] = np.array(waiting[longest].needs()) / limit
                chosen.append(part)
        yield chosen
    waiting[:] = [p for p, x in zip(waiting, free) if x]


def pack(docs: DataFrame, tokenizer: bytes, end_id: int, length: int = 2048, max_segments: int | None = None,
         max_loss_tokens: int | None = None, prompt: str | None = None) -> DataFrame:
    """Cut the texts of ``docs`` into pieces and place every piece in a sequence.

    ``ids`` holds a piece's token ids as little-endian 32-bit numbers; ``start``
    counts the ids of the example before it, ``offset`` those of the sequence. Each
    example ends in ``end_id``. With ``prompt``, the name of a text column, its
    tokens come first and bear no loss. ``max_segments`` and ``max_loss_tokens`` limit
    a sequence where given, as instruction data may need. A null text is empty: its only id is
    ``end_id``. Rows without an id are packed like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)
    limits = (length, max_segments or length, max_loss_tokens or length)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")]
    columns += [F.col(prompt).alias("prompt")] if prompt else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, number = _encoder(model.value), [], TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            ready: list[list[Piece]] = []
            for piece in _examples(batch, words, end_id):
                while len(piece.ids) >= length and piece.cut(length)[0].needs()[2] <= limits[2]:
                    whole, piece = piece.cut(length)
                    ready.append([whole])
                while len(piece.ids) and (len(piece.ids) > length or piece.needs()[2] > limits[2]):
                    part, piece = piece.cut(min(length, max(0, piece.loss_from - piece.start) + limits[2]))
                    waiting.append(part)
                if len(piece.ids):
                    waiting.append(piece)
                if len(waiting) > WAITING:
                    ready += sequences(waiting, limits, WAITING // 2)
            yield _rows(ready, number)
            number += len(ready)
        yield _rows(list(sequences(waiting, limits, 0)), number)

    return docs.select(*columns).mapInArrow(run, SCHEMA)


_ENCODERS: dict[int, WordIds] = {}


def _encoder(model: bytes) -> WordIds:
    """One word cache for all tasks that a Python worker runs."""
    if hash(model) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[hash(model)] = WordIds(word_encoder(model))
    return _ENCODERS[hash(model)]


def _examples(batch: pa.RecordBatch, words: WordIds, end_id: int) -> Iterator[Piece]:
    def by_text(column: str) -> tuple[np.ndarray, np.ndarray]:
        ids, size, text = words.of(*text_bytes(batch.column(column)))
        count = np.bincount(text, size, batch.num_rows).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(count)])

    ids, at = by_text("text")
    lead, lead_at = by_text("prompt") if "prompt" in batch.schema.names else (ids[:0], at * 0)
    for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        before = lead[lead_at[row]:lead_at[row + 1]]
        whole = np.concatenate([before, ids[at[row]:at[row + 1]], [end_id]]).astype("<i4")
        yield Piece(doc_id, 0, whole, len(before), len(whole))


def _rows(packed: list[list[Piece]], number: int) -> pa.RecordBatch:
    rows = [(p, number + i, at) for i, pieces in enumerate(packed)
            for p, at in zip(pieces, np.cumsum([0] + [len(p.ids) for p in pieces]).tolist())]
    column = lambda values, kind=pa.int64(): pa.array(values, kind)
    return pa.record_batch({
        "doc_id": column([p.doc_id for p, _, _ in rows]), "start": column([p.start for p, _, _ in rows]),
        "length": column([len(p.ids) for p, _, _ in rows]),
        "ids": column([p.ids.tobytes() for p, _, _ in rows], pa.binary()),
        "loss_tokens": column([p.needs()[2] for p, _, _ in rows]),
        "doc_tokens": column([p.doc_tokens for p, _, _ in rows]),
        "sequence_id": column([s for _, s, _ in rows]), "offset": column([o for _, _, o in rows])})
