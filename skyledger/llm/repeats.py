"""Removal of passages that occur more than once in a corpus.

A byte goes if some string of WINDOW bytes that covers it also starts anywhere
else. Comparing all strings of a corpus would move several times its size, so
each string is found through an anchor: of the GRAM-byte grams inside it, the
one with the smallest hash. Equal strings have equal anchors at the same place.

1. Every anchor is reported with a hash of its context, the stretch of text over
   all strings that it stands for. An anchor seen once needs nothing more. If all
   its contexts are the same, all of their strings are repeated.
2. Where an anchor has different contexts, passages begin or end, and only there
   are single strings compared.

Texts lie in buckets of bounded size. Buckets exchange sorted hashes, not text:
each hash goes to the task that sees all equal ones, and the answer comes back.
A bucket reports two contexts of an anchor at most, which is enough to show that
they differ, so a line that every text holds costs two records a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import mix, slices, text_bytes

WINDOW = 200
GRAM = 96
#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 8_000_000
#: Bytes of text hashed at once. The arrays of such a slice fit a processor's cache.
SLICE_BYTES = 250_000
#: Buckets for each task that compares hashes.
BUCKETS_A_GROUP = 4

_BASE = 0x9E3779B97F4A7C15
_SYMBOL = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    factors = np.full((2, size + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


class Anchors:
    """Anchors of the texts of one slice: the strings starting at ``low`` to ``high`` are theirs."""

    def __init__(self, texts: pa.Array, window: int = WINDOW, gram: int = GRAM):
        self.window = window
        self.data, self.bounds = text_bytes(texts)
        n = len(self.data)
        sums = self.sums()
        first, last = self.bounds[:-1], self.bounds[1:] - window + 1
        some = last > first
        edges = np.zeros(n + 1, np.int8)
        np.add.at(edges, first[some], 1)
        np.add.at(edges, last[some], -1)
        start = np.flatnonzero(np.cumsum(edges[:n], dtype=np.int8))
        if len(start) == 0:
            self.low = self.high = self.place = start
            self.gram = self.context = np.zeros(0, np.uint64)
            return
        grams = self.hashes(sums, np.arange(n - gram + 1), gram)
        key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = window - gram + 1
        blocks = np.full(-(-len(key) // width) * width, ~np.uint64(0))
        blocks[:len(key)] = key
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        place = (np.minimum(behind[start], ahead[start + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        self.low, self.high = start[new], start[np.append(new[1:], len(start)) - 1]
        self.place = place[new]
        self.gram = grams[self.place]
        size = self.high - self.low + window
        self.context = mix(self.hashes(sums, self.low, size) + (self.place - self.low + (size << 16)).astype(np.uint64))

    def powers(self) -> tuple[np.ndarray, np.ndarray]:
        return _powers(max(1 << SLICE_BYTES.bit_length(), 1 << len(self.data).bit_length()))

    def sums(self) -> np.ndarray:
        """Polynomial hashes of the bytes before each offset; made anew when asked for, as they take eight times the text."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_SYMBOL[self.data] * self.powers()[0][:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the bytes from each start on."""
        return mix((sums[start + size] - sums[start]) * self.powers()[1][start])

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string of the anchors ``which``."""
        if len(which) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        count = self.high[which] - self.low[which] + 1
        start = np.arange(int(count.sum())) + np.repeat(self.low[which] - np.cumsum(count) + count, count)
        return start, self.hashes(self.sums(), start, self.window)


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _twice(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, sorted."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _sent(bucket: int, route: np.ndarray, records: np.ndarray, groups: int) -> pa.Table:
    """Records dealt to ``groups`` by ``route``: one row for each group."""
    to = (route >> np.uint64(16)) % np.uint64(groups)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(groups + 1))
    some = np.flatnonzero(np.diff(cuts))
    return pa.table({"to": pa.array(some, pa.int32()), "bucket": pa.array(np.full(len(some), bucket), pa.int32()),
                     "records": pa.array([records[order[cuts[i]:cuts[i + 1]]].tobytes() for i in some], pa.binary())})


_SENT = "to int, bucket int, records binary"
_ANSWER = "bucket int, kind int, records binary"
#: Kinds of answers: anchors whose context recurs, anchors whose strings are to be compared, strings found elsewhere.
WHOLE, COMPARE, STRING = 0, 1, 2


def _received(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x, np.uint64).reshape(-1, width) for x in table.column("records").to_pylist()]
    return np.concatenate(parts), np.repeat(table.column("bucket").to_numpy(), [len(p) for p in parts])


def _answer(bucket: np.ndarray, kinds: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    rows = []
    for kind, (chosen, value) in kinds.items():
        own, value = bucket[chosen], value[chosen]
        order = np.argsort(own, kind="stable")
        ids, first = np.unique(own[order], return_index=True)
        rows += [(int(b), kind, part.tobytes()) for b, part in zip(ids, np.split(value[order], first[1:]))]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table({"bucket": pa.array(columns[0], pa.int32()), "kind": pa.array(columns[1], pa.int32()),
                     "records": pa.array(columns[2], pa.binary())})


def _match_contexts(table: pa.Table) -> pa.Table:
    """All equal anchors meet here: which have one context in several buckets, and which have several contexts."""
    record, bucket = _received(table, 2)
    order = np.lexsort((record[:, 1], record[:, 0]))
    (anchor, context), bucket = record[order].T, bucket[order]
    first = np.flatnonzero(np.insert(anchor[1:] != anchor[:-1], 0, True))
    count = np.diff(np.append(first, len(anchor)))
    several = np.repeat(context[first] != context[first + count - 1], count)
    return _answer(bucket, {WHOLE: (~several & np.repeat(count > 1, count), anchor), COMPARE: (several, anchor)})


def _match_strings(table: pa.Table) -> pa.Table:
    record, bucket = _received(table, 1)
    return _answer(bucket, {STRING: (_in(record[:, 0], _twice(record[:, 0])), record[:, 0])})


class _Bucket:
    """The texts of a bucket with the answers that it has so far."""

    def __init__(self, texts: pa.Table, answers: pa.Table | None = None):
        self.slices = [Anchors(piece.column("text")) for piece in
                       slices(iter(texts.select(["text"]).to_batches()), size=SLICE_BYTES)]
        known = {k: [] for k in (WHOLE, COMPARE, STRING)}
        if answers is not None:
            for kind, record in zip(answers.column("kind").to_pylist(), answers.column("records").to_pylist()):
                known[kind].append(np.frombuffer(record, np.uint64))
        self.recurs, self.differs, self.string = (np.unique(_join(known[k])) for k in (WHOLE, COMPARE, STRING))
        self.twice = _twice(_join([a.context for a in self.slices]))

    def records(self) -> np.ndarray:
        """Every anchor with its smallest and its largest context hash."""
        record = np.stack([_join([a.gram for a in self.slices]), _join([a.context for a in self.slices])], axis=1)
        record = record[np.lexsort((record[:, 1], record[:, 0]))]
        if len(record) == 0:
            return record
        new = record[1:, 0] != record[:-1, 0]
        return record[np.insert(new, 0, True) | np.append(new, True)]

    def whole(self, a: Anchors) -> np.ndarray:
        """Which anchors stand for repeated strings alone."""
        return _in(a.gram, self.recurs) | _in(a.context, self.twice)

    def strings(self) -> np.ndarray:
        """Hashes of the strings to compare; each context gives its own once."""
        parts, seen = [], np.zeros(0, np.uint64)
        for a in self.slices:
            which = np.flatnonzero(_in(a.gram, self.differs))
            context, first = np.unique(a.context[which], return_index=True)
            new = ~_in(context, seen)
            seen = np.sort(np.concatenate([seen, context[new]]))
            parts.append(a.strings(which[first[new]])[1])
        return _join(parts)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row`` (its columns but text) with what is left of its text.

    ``kept`` has the remaining bytes of the UTF-8 text, which may begin or end
    inside a character. n_bytes, n_removed and n_spans count the bytes of the text,
    the removed ones and the removed stretches. Null texts are empty. Texts are
    compared as they came: of a repeated passage, no copy stays. Equal rows count as
    different texts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    groups = buckets // BUCKETS_A_GROUP + 1
    others = [F.col(c) for c in docs.columns if c != "text"]
    own = F.pmod(F.xxhash64("text", "doc_id"), F.lit(buckets)).cast("int")
    rows = docs.select(own.alias("bucket"), F.coalesce("text", F.lit("")).alias("text"), F.struct(*others).alias("row"))
    texts = rows.groupBy("bucket")

    def report(key: tuple, table: pa.Table) -> pa.Table:
        record = _Bucket(table).records()
        return _sent(key[0].as_py(), record[:, 0], record, groups)

    def report_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _sent(0, np.zeros(0, np.uint64), np.zeros(0, np.uint64), groups)
        found = np.unique(_Bucket(table, answers).strings())
        return _sent(table.column("bucket")[0].as_py(), found, found, groups)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = _Bucket(table, answers)
        repeated = np.sort(np.concatenate([bucket.string, _twice(bucket.strings())]))
        kept, counts = [], [np.zeros((0, 3), np.int64)]
        for a in bucket.slices:
            whole = bucket.whole(a)
            start, value = a.strings(np.flatnonzero(~whole & _in(a.gram, bucket.differs)))
            start = start[_in(value, repeated)]
            change = np.zeros(len(a.data) + 1, np.int64)
            for at, step in ((a.low[whole], 1), (a.high[whole] + WINDOW, -1), (start, 1), (start + WINDOW, -1)):
                np.add.at(change, at, step)
            gone = np.cumsum(change[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[a.bounds[:-1][a.bounds[:-1] < len(gone)]] = gone[a.bounds[:-1][a.bounds[:-1] < len(gone)]]
            spans = np.concatenate([[0], np.cumsum(begins)])
            counts.append(np.stack([np.diff(a.bounds), np.diff(total[a.bounds]), np.diff(spans[a.bounds])], axis=1))
            left, at = a.data[~gone].tobytes(), (a.bounds - total[a.bounds]).tolist()
            kept += [left[s:e] for s, e in zip(at[:-1], at[1:])]
        n = np.concatenate(counts)
        return pa.table({"row": table.column("row"), "kept": pa.array(kept, pa.binary()),
                         "n_bytes": n[:, 0], "n_removed": n[:, 1], "n_spans": n[:, 2]})

    contexts = texts.applyInArrow(report, _SENT).groupBy("to").applyInArrow(_match_contexts, _ANSWER)
    strings = (texts.cogroup(contexts.groupBy("bucket")).applyInArrow(report_strings, _SENT)
               .groupBy("to").applyInArrow(_match_strings, _ANSWER))
    row = rows.schema["row"].dataType.simpleString()
    return texts.cogroup(contexts.union(strings).groupBy("bucket")).applyInArrow(
        cut, f"row {row}, kept binary, n_bytes long, n_removed long, n_spans long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; n_chars, if there, follows.

    Characters that a cut leaves incomplete go too. Rows stay, with an empty text
    if nothing is left.
    """
    text = F.call_function("try_validate_utf8", F.col("kept").cast("string"))
    whole = F.coalesce(text, F.regexp_replace(F.call_function("make_valid_utf8", F.col("kept").cast("string")), "�", ""))
    found = remove_repeats(docs).select("row.*", whole.alias("text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)
