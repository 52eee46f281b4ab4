"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

A text's fingerprint has 64 bits: each bit is the majority of that bit over the
hashes of the text's word shingles. Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form components.

Finding all such pairs: the 64 bits are cut into ``max_bits + 2`` blocks, so two
linked fingerprints agree on at least two whole blocks. Each distinct
fingerprint goes to one bucket for each pair of blocks. Inside a task, the
fingerprints of each bucket are sorted by Gray rank, where neighbours share many
bits; groups of them are factored into nodes that hold the shared bits (pattern
and mask). A search adds up differences from the top node down and drops a whole
group once they exceed the limit.

Only a spanning forest of the links leaves a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts, write_table
from skyledger.llm.components import component_of
from skyledger.llm.url_filter import BLOCKS, WORDS, bits_of

#: Children of a node of the index.
FANOUT = 8
#: Rows of a bucket handled in one task; larger buckets are dealt in pairs of parts.
PART_ROWS = 20_000
_KEY = "key struct<no_id: boolean, id: bigint, text: bigint, text_too: bigint>"


def _row_key() -> Column:
    """Equal for rows with equal doc_id and text; sorts by doc_id, null last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"),
                    F.xxhash64("text").alias("text"), F.xxhash64(F.lit(1), "text").alias("text_too"))


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The fingerprint of one text: ASCII letters lower-cased, split at white space."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(tokens) - words + 1)
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts[:count].tolist(), last.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4, seed: int = 42, keyed: bool = False) -> DataFrame:
    """doc_id and ``bits`` (the fingerprint as a signed long) of every row.

    A null text counts as empty; a text without words has fingerprint zero.
    ``keyed`` adds ``key``, which is equal for rows with equal doc_id and text.
    """
    key = [_row_key().alias("key")] if keyed else []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [fingerprint((t or "").encode(), words, seed) for t in batch.column("text").to_pylist()]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "bits": np.array(bits, np.uint64).view(np.int64)}
                               | ({"key": batch.column("key")} if keyed else {}))

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text"), *key), work,
                     ", ".join(["doc_id long, bits long", *([_KEY] if keyed else [])]))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest item that each of ``size`` items reaches by the links a-b."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label[label], label):
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


class GrayIndex:
    """Hierarchy over codes sorted by Gray rank.

    Each node keeps the bits that all codes below it share. ``links`` searches
    every code at once, level by level.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.levels: list[tuple[np.ndarray, np.ndarray]] = [(codes, np.full(len(codes), ~np.uint64(0)))]
        while len(self.levels[-1][0]) > FANOUT:
            pattern, mask = self.levels[-1]
            first = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & mask, first)
            zeros = np.bitwise_and.reduceat(~pattern & mask, first)
            self.levels.append((ones, ones | zeros))

    def links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect exactly the codes within ``max_bits`` of one another.

        Where all codes of a group lie within the limit of one another, they are
        linked in a chain and later searches stop at the group as a whole.
        """
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= max_bits
        a.append(np.flatnonzero(near))
        b.append(np.flatnonzero(near) + 1)
        block = max(16, 2_000_000 // len(self.codes))  # bounds the pairs held at once
        for begin in range(0, len(self.codes), block):
            query = np.arange(begin, min(begin + block, len(self.codes)))
            if sum(map(len, a)) > 4_000_000:
                root = roots(len(self.codes), np.concatenate(a), np.concatenate(b))
                a, b = [np.arange(len(root))], [root]
            top = len(self.levels[-1][0])
            who, node = np.repeat(query, top), np.tile(np.arange(top), len(query))
            known = np.zeros(len(who), np.uint64)
            differ = np.zeros(len(who), np.int64)
            for depth in range(len(self.levels) - 1, -1, -1):
                pattern, mask = self.levels[depth]
                # Only bits that the parent did not fix are compared; the rest is added up already.
                differ = differ + np.bitwise_count((self.codes[who] ^ pattern[node]) & mask[node] & ~known)
                width = FANOUT**depth
                keep = (differ <= max_bits) & ((node + 1) * width > who)
                who, node, differ = who[keep], node[keep], differ[keep]
                free = 64 - np.bitwise_count(mask[node]).astype(np.int64)
                whole = differ + free <= max_bits
                first = np.minimum(node[whole] * width, len(self.codes) - 1)
                a.append(who[whole])
                b.append(first)
                if depth == 0:
                    break
                who, node, differ = who[~whole], node[~whole], differ[~whole]
                known = np.repeat(mask[node], FANOUT)
                who, differ = np.repeat(who, FANOUT), np.repeat(differ, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(self.levels[depth - 1][0])
                who, node, differ, known = who[real], node[real], differ[real], known[real]
        for depth in range(1, len(self.levels)):
            # Codes of a group that fixes all but max_bits bits are within the limit of each other.
            free = 64 - np.bitwise_count(self.levels[depth][1]).astype(np.int64)
            width = FANOUT**depth
            for node in np.flatnonzero(free <= max_bits).tolist():
                rest = np.arange(node * width + 1, min((node + 1) * width, len(self.codes)))
                a.append(rest)
                b.append(np.full(len(rest), node * width))
        return np.concatenate(a), np.concatenate(b)


def bucket_links(bucket: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links (code, smallest code reached) inside each bucket."""
    order = np.lexsort((gray_rank(codes), bucket))
    bucket, codes = bucket[order], codes[order]
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(bucket)))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Small buckets, one node each: all are compared at once, at growing distance.
    small = np.repeat(size <= FANOUT, size)
    for step in range(1, FANOUT):
        left = np.flatnonzero(small[:-step] & (bucket[step:] == bucket[:-step])) if len(bucket) > step else first[:0]
        left = left[np.bitwise_count(codes[left] ^ codes[left + step]) <= max_bits]
        a.append(left)
        b.append(left + step)
    for at, n in zip(first[size > FANOUT].tolist(), size[size > FANOUT].tolist()):
        x, y = GrayIndex(codes[at:at + n]).links(max_bits)
        a.append(x + at)
        b.append(y + at)
    root = roots(len(codes), np.concatenate(a), np.concatenate(b))
    linked = root != np.arange(len(codes))
    return codes[linked], codes[root[linked]]


def _bucket_keys(max_bits: int) -> list:
    """Columns with one key per pair of blocks of ``bits``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges[:-1], edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(signed(a | b))))
            for i, (a, b) in enumerate(combinations(blocks, 2))]


def near_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect distinct ``bits`` within ``max_bits`` of one another.

    A bucket over PART_ROWS rows is cut into parts and every pair of parts is
    searched by a task of its own, so no task holds an unbounded bucket.
    """
    rows = codes.select("bits", F.explode(F.array(*_bucket_keys(max_bits))).alias("bucket"))
    large = (rows.groupBy("bucket").count().where(F.col("count") > PART_ROWS)
             .select("bucket", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("bits", F.lit("part")), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (rows.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).withColumn("other", other)
             .select("bits", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows_held = 0

        def flush(upto_last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, rows_held
            if not held:
                return
            bucket, bits = (np.concatenate(x) for x in zip(*held))
            cut = len(bucket) if upto_last else int(np.searchsorted(bucket, bucket[-1]))
            held = [(bucket[cut:], bits[cut:])]
            rows_held = len(bucket) - cut
            if cut:
                a, b = bucket_links(bucket[:cut], bits[:cut].view(np.uint64), max_bits)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            held.append((batch.column("bucket").to_numpy(), batch.column("bits").to_numpy()))
            rows_held += batch.num_rows
            if rows_held > 200_000:
                yield from flush(False)
        yield from flush(True)

    return (dealt.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "bits")
            .mapInArrow(search, "a long, b long").distinct())


def _smallest(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Every row of ``prints`` with ``smallest``, the least value of ``column`` in its component."""
    codes = prints.groupBy("bits").agg(F.min(column).alias("first"))
    label = component_of(near_links(codes.select("bits"), max_bits))
    owner = codes.join(label, codes.bits == label.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = owner.groupBy("root").agg(F.min("first").alias("smallest"))
    return prints.join(owner.join(smallest, "root").select("bits", "smallest"), "bits")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """doc_id, bits and component_id (smallest doc_id reachable) of every row.

    Rows with a null doc_id keep it and take part like any other; a component
    of such rows alone has a null id. Repeated rows are returned as often as they come.
    """
    prints = write_table(fingerprints(docs, words, seed), "simhash")
    return _smallest(prints, "doc_id", max_bits).select("doc_id", "bits", F.col("smallest").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: exactly one row of each component stays.

    It is one with the smallest doc_id; a row with a null doc_id stays only where
    the component has no other. Columns are those of ``docs``.
    """
    prints = write_table(fingerprints(docs, words, seed, keyed=True), "simhash")
    stays = (F.col("key") == F.col("smallest")).alias("stays")
    # Keys that go, and keys that stay but belong to several rows.
    listed = write_table(_smallest(prints, "key", max_bits).groupBy("key", stays).agg(F.count("*").alias("rows"))
                         .where("not stays or rows > 1").select(F.col("key").alias("_listed"), "stays"), "simhash-listed")
    # A filter of bounded size lets most rows pass where they are; only those it may hold are shuffled.
    code = F.xxhash64("_listed")
    held = listed.select(F.pmod(code, F.lit(BLOCKS)).alias("block"), *bits_of(code)).groupBy("block").agg(
        *(F.bit_or(f"w{i}").alias(f"b{i}") for i in range(WORDS)))
    keyed = docs.select(F.struct("*").alias("row"), _row_key().alias("key"))
    code = F.xxhash64("key")
    asked = keyed.select("*", F.pmod(code, F.lit(BLOCKS)).alias("block"), *bits_of(code)).join(F.broadcast(held), "block", "left")
    possible = F.lit(True)
    for i in range(WORDS):
        possible &= F.coalesce(F.col(f"b{i}"), F.lit(0)).bitwiseAND(F.col(f"w{i}")) != 0
    stay = asked.where(~possible).select("row.*")
    rest = asked.where(possible).select("row", "key").join(listed, F.col("key") == F.col("_listed"), "left")
    once = rest.where(F.coalesce("stays", F.lit(True))).dropDuplicates(["key"])  # keys that are not listed have one row
    return stay.union(once.select("row.*"))
