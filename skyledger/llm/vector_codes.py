"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled and rounded down to whole numbers, so all distances and sums
are exact and do not depend on how rows are spread over tasks. To find nearest
entries, the distinct parts of a batch are laid out as a trie in lexicographic
order: a node stands for the first components that several parts share, and holds
their distance to every entry summed so far. The trie is walked depth first, a run
of leaves at a time, so that a shared beginning is summed once and memory stays
bounded. At a leaf the smallest sum names the entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import write_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps to a unit; components further than LARGEST steps from zero are taken as LARGEST.
SCALE = 256
LARGEST = 1 << 26
#: Leaves of the trie that are walked at once.
RUN = 4096


class Leaves(NamedTuple):
    """Leaves of a trie: ``rows`` of the batch with the number of the leaf that each belongs to."""

    rows: np.ndarray
    leaf: np.ndarray
    value: np.ndarray
    entry: np.ndarray
    distance: np.ndarray


def walk(values: np.ndarray, book: np.ndarray) -> Iterator[Leaves]:
    """Nearest entry of ``book`` and squared distance for each distinct row of ``values``; ties to the lower entry."""
    order = np.lexsort(values.T[::-1])
    values = values[order]
    begins = np.ones(values.shape, bool)  # whether a node begins at this row and depth
    begins[1:] = np.logical_or.accumulate(values[1:] != values[:-1], axis=1)
    for at in range(0, len(values), RUN):
        run, new = values[at:at + RUN], begins[at:at + RUN].copy()
        new[0] = True
        node, sums = np.zeros(len(run), np.int64), np.zeros((1, len(book)), np.int64)
        for depth in range(run.shape[1]):
            first = np.flatnonzero(new[:, depth])
            sums = sums[node[first]] + (run[first, depth, None] - book[:, depth]) ** 2
            node = np.cumsum(new[:, depth]) - 1
        entry = sums.argmin(axis=1)
        yield Leaves(order[at:at + RUN], node, run[first], entry, sums[np.arange(len(sums)), entry])


def _whole_numbers(vectors: DataFrame, vector: str, columns: list[str]) -> DataFrame:
    """``columns`` and ``steps`` (little-endian 32-bit numbers) of the rows with a usable vector."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(vector).is_valid())
            lists = batch.column(vector)
            size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # a null component becomes NaN
            first = np.cumsum(size) - size
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            steps = np.clip(np.floor(np.where(np.isfinite(flat), flat, 0.0) * SCALE), -LARGEST, LARGEST).astype("<i4")
            good = (bad[first + size] == bad[first]) & (size > 0)
            kept = [steps[s:s + n].tobytes() for s, n in zip(first[good].tolist(), size[good].tolist())]
            batch = batch.filter(pa.array(good))
            yield pa.record_batch({**{c: batch.column(c) for c in columns}, "steps": pa.array(kept, pa.binary())})

    schema = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns), "steps binary"])
    return vectors.select(*columns, vector).mapInArrow(work, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def _trained(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the rounded-down mean of its parts; unused entries stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # last: number of parts
        for batch in batches:
            if batch.num_rows:
                steps = _matrix(batch.column("steps"))
                for part in range(parts):
                    for found in walk(steps[:, part * width:(part + 1) * width], books[part]):
                        count = np.bincount(found.leaf, minlength=len(found.entry))
                        weighted = np.column_stack([found.value * count[:, None], count])
                        np.add.at(total[part], found.entry, weighted)
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": at, "total": total.ravel()[at]})

    sums = np.zeros(parts * entries * (width + 1), object)
    found = rows.select("steps").mapInArrow(add, "at long, total long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for row in found.toLocalIterator():  # as many rows as the codebooks have numbers, at most
        sums[row["at"]] = int(row["total"])
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, width] > 0
    books = books.copy()
    books[used] = (sums[used][:, :width] // sums[used][:, width:]).astype(np.int64)
    return books


def encode(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (),
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    The codes have the columns ``key``, those of ``keep``, ``code`` (one byte a part)
    and ``error``, the squared distance between a vector and what its code stands for.
    Codebooks start as the vectors with the smallest keys and are trained on all rows.
    Left out are vectors that are null or empty, hold a null or non-finite component, or differ
    in length from the one with the smallest key. ``parts`` must divide that length;
    ``entries`` is 256 at most. Repeated rows are coded as often as they come.
    """
    rows = write_table(_whole_numbers(vectors, vector, [key, *keep]), "vector-steps")
    in_order = [F.asc_nulls_last(key), "steps"]
    first = rows.select(key, "steps").orderBy(*in_order).first()
    size = len(first["steps"]) if first else 4 * parts
    if size % (4 * parts):
        raise ValueError(f"vectors of {size // 4} components can't be cut into {parts} equal parts")
    rows = rows.where(F.octet_length("steps") == size)
    start = [np.frombuffer(r["steps"], "<i4") for r in rows.select(key, "steps").orderBy(*in_order).limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, size // (4 * parts)).swapaxes(0, 1)
    for _ in range(rounds if start else 0):
        books = _trained(rows, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            steps = _matrix(batch.column("steps")).reshape(batch.num_rows, parts, -1) if batch.num_rows else code
            for part in range(parts if batch.num_rows else 0):
                for found in walk(steps[:, part], books[part]):
                    code[found.rows, part] = found.entry[found.leaf]
                    error[found.rows] += found.distance[found.leaf]
            columns = {c: batch.column(c) for c in (key, *keep)}
            yield pa.record_batch({**columns, "code": pa.array([c.tobytes() for c in code], pa.binary()), "error": error})

    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, *keep)),
                        "code binary", "error long"])
    return rows.mapInArrow(assign, schema), books


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, code)]) / SCALE
