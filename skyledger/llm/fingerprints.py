"""Document fingerprints from prefix polynomial hashes.

For a text of code points c[0], c[1], ... the prefix array holds, for every i,
the sum of c[j] * B^j over j < i modulo a prime. From it the hash of any span
follows in constant time, so two spans are compared without reading them, and
the longest common extension of two texts is found by binary search.

A fingerprint keeps the hash of the whole text and of its prefixes and suffixes
at lengths that grow geometrically. Two fingerprints therefore tell how far the
texts agree from the start and from the end. Of the spans of INNER characters
inside the text it keeps the smallest hashes, which tell how much two texts share
that were changed at both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
#: Marks for each doubling of the length.
MARKS = 4
_HEX = 6
#: Length of inner spans, how many hashes of them are kept, and hexadecimal digits for each.
INNER, KEPT, _INNER_HEX = 12, 32, 12
#: Bytes of text in a range of rows, on average, at most.
RANGE_BYTES = 128_000_000


class _Powers:
    """Powers of a base and of its inverse modulo PRIME, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = np.ones(1, np.int64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.up) < n:
            step = pow(self.base, len(self.up), PRIME)
            self.up = np.concatenate([self.up, self.up * step % PRIME])
        return self.up


_POWERS = [_Powers(b) for b in BASES]
_INVERSES = [_Powers(pow(b, -1, PRIME)) for b in BASES]


class PrefixHashes:
    """Prefix arrays of one text under two bases."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.size = len(points)
        self.sums = []
        for powers in _POWERS:
            total = np.zeros(self.size + 1, np.int64)
            np.cumsum(points * powers.upto(self.size)[:self.size] % PRIME, out=total[1:])
            self.sums.append(total % PRIME)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """62-bit hashes of text[start:end] for arrays of starts and ends."""
        low, high = ((total[end] - total[start]) % PRIME * back.upto(self.size + 1)[start] % PRIME
                     for total, back in zip(self.sums, _INVERSES))
        return high << 31 | low

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether both texts hold the same span; each must be that long."""
        one = self.spans(np.array([start]), np.array([start + length]))
        return bool(one == other.spans(np.array([other_start]), np.array([other_start + length])))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """The number of characters that agree from these places on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


_LENGTHS = np.unique(np.round(2.0 ** (np.arange(35 * MARKS) / MARKS)).astype(np.int64))


def fingerprint(text: str) -> str:
    """``length:whole:inner:prefixes:suffixes`` in hexadecimal; equal texts have equal ones."""
    hashes = PrefixHashes(text)
    n = hashes.size
    length = _LENGTHS[:np.searchsorted(_LENGTHS, n, side="right")]
    none = np.zeros(len(length), np.int64)
    marks = [hashes.spans(none, length), hashes.spans(n - length, none + n)]
    text_of = lambda values: "".join(f"{v % 0xFFFFFD:0{_HEX}x}" for v in values.tolist())
    whole = int(hashes.spans(np.array([0]), np.array([n]))[0])
    start = np.arange(max(n - INNER + 1, 0))
    inner = hashes.spans(start, start + INNER) & ((1 << 4 * _INNER_HEX) - 1)
    if len(inner) > 8 * KEPT:  # far more than are kept, even if some come twice
        few = inner[inner < np.partition(inner, 4 * KEPT)[4 * KEPT]]
        inner = few if len(np.unique(few)) >= KEPT else inner
    kept = "".join(f"{v:0{_INNER_HEX}x}" for v in np.unique(inner)[:KEPT].tolist())
    return f"{n:x}:{whole:016x}:{kept}:{text_of(marks[0])}:{text_of(marks[1])}"


def _inner_likeness(a: str, b: str) -> float:
    """Share of inner spans that two texts have in common, estimated from the smallest hashes of both."""
    one, other = ({x[i:i + _INNER_HEX] for i in range(0, len(x), _INNER_HEX)} for x in (a, b))
    smallest = sorted(one | other)[:KEPT]
    both = sum(x in one and x in other for x in smallest) / max(len(smallest), 1)
    return 2 * both / (1 + both)


def likeness(one: str, other: str) -> float:
    """Share of the longer text that both have in common.

    Exact for equal texts (1). Otherwise what agrees at the start and the end, within the
    spacing of the marks, or, where that is less than half of it, an estimate from inner spans.
    """
    if one == other:
        return 1.0
    (n, _, inner, *a), (m, _, other_inner, *b) = one.split(":"), other.split(":")
    n, m = int(n, 16), int(m, 16)
    shared = 0.0
    for x, y in zip(a, b):
        low, high = 0, min(len(x), len(y)) // _HEX
        top = high
        while low < high:  # all marks before the first difference agree
            middle = (low + high + 1) // 2
            if x[:middle * _HEX] == y[:middle * _HEX]:
                low = middle
            else:
                high = middle - 1
        if low:
            following = int(_LENGTHS[low]) if low < top else min(n, m, int(_LENGTHS[low]))
            shared += (int(_LENGTHS[low - 1]) * following) ** 0.5
    ends, inside = min(shared, min(n, m)) / max(n, m, 1), _inner_likeness(inner, other_inner) * min(n, m) / max(n, m, 1)
    return ends if 2 * ends >= inside else inside


def with_next(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Rows (place, copied, doc_id, text) so laid out that each text's successor follows it.

    The order is by descending doc_id (nulls last), then by text hash. Rows are dealt
    into ranges of ids, those without an id into ranges of hashes, one range a task and
    more of them the more text there is. The first row of each range is copied to the
    end of the range before it, and that of the first range to the end of the last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // range_bytes))
    cuts = np.unique(np.array(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))

    @F.arrow_udf("int")
    def place_of(doc_id: pa.Array) -> pa.Array:
        return _places(doc_id, cuts)

    code = F.xxhash64("text")
    of_hash = F.floor((code / F.lit(2.0 ** 64) + 0.5) * parts).cast("int") + len(cuts) + 1
    # The first row of a range has the largest of these.
    first = F.struct("doc_id", F.bitwise_not(code).alias("code"))
    placed = rows.withColumn("own", F.coalesce(place_of("doc_id"), of_hash))
    heads = placed.groupBy("own").agg(F.max(first).alias("head")).orderBy("own").collect()
    ranges = [(h.own, i, (i - 1) % len(heads), h.head) for i, h in enumerate(heads)]
    ends = spark.createDataFrame(ranges, "own int, place int, before int, head struct<doc_id: long, code: long>")
    here = F.struct("place", F.lit(False).alias("copied"))
    there = F.struct(F.col("before").alias("place"), F.lit(True).alias("copied"))
    places = F.when(F.col("head").eqNullSafe(first), F.array(here, there)).otherwise(F.array(here))
    return (placed.join(F.broadcast(ends), "own")
            .select(F.explode(places).alias("at"), "doc_id", "text").select("at.*", "doc_id", "text")
            .repartitionById(max(len(heads), 1), "place")
            .sortWithinPartitions("place", "copied", F.desc_nulls_last("doc_id"), code))


def _places(doc_id: pa.Array, cuts: np.ndarray) -> pa.Array:
    """Ranges in descending order of id; null ids stay null."""
    value = doc_id.fill_null(0).to_numpy(zero_copy_only=False).astype(float)
    return pa.array((len(cuts) - np.searchsorted(cuts, value)).astype(np.int32), mask=np.asarray(doc_id.is_null()))


def compare_with_next(docs: DataFrame, edit, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """For every text: itself after ``edit(text, next text)``, and three fingerprints compared.

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts are empty; a single row follows itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        out: list[tuple] = []
        size = 0
        for batch in batches:
            for place, copied, doc_id, text in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                if copied and (held is None or held[0] != place):
                    continue  # only the first copy follows the last row
                mark = fingerprint(text)
                if held is not None:
                    _, own_id, own, own_mark = held
                    edited = edit(own, text)
                    edited_mark = fingerprint(edited)
                    out.append((own_id, len(own), edited, own_mark, edited_mark,
                                likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                    size += len(edited)
                    if size > 4_000_000:
                        yield _batch(out)
                        out, size = [], 0
                held = None if copied else (place, doc_id, text, mark)
        yield _batch(out)

    return with_next(docs, range_bytes).mapInArrow(run, ", ".join(f"{n} {t}" for n, t, _ in _COLUMNS))


_COLUMNS = [("doc_id", "long", pa.int64()), ("n_chars", "long", pa.int64()), ("edited_text", "string", pa.string()),
            ("fingerprint", "string", pa.string()), ("edited_fingerprint", "string", pa.string()),
            ("near_edited", "double", pa.float64()), ("near_next", "double", pa.float64())]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_COLUMNS)
    return pa.record_batch({name: pa.array(values, kind) for (name, _, kind), values in zip(_COLUMNS, columns)})
