"""A trie of conversations by their turns: which beginnings are shared, and by how many.

Every turn gets an id of 16 bytes, and a conversation's key is its turns' ids in a
row. Keys are sorted over the cluster and inserted, a bounded run at a time, into
an adaptive radix tree: nodes choose the layout of their branches by how many they
have, and bytes without a branch are compressed into a path. Tree nodes lie at any
byte, so only depths at the end of an id count as nodes of the trie.

A run sees a part of the beginnings that it shares with its neighbours. Everything
reported of a node is a sum or a minimum, so these parts are added up afterwards.
A node that two runs share counts as new only in the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import write_table

ID = 16
#: Keys and bytes of keys that are held in one tree.
RUN_KEYS, RUN_BYTES = 20_000, 16_000_000
#: Conversation ids that one row lists at most.
BLOCK = 65_536


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns`` (id and bytes of each) of every conversation in rows of conv_id, turn, role, text.

    Turns are ordered by ``turn``, null first, and those with the same number by their id.
    Equal role and text give equal ids; a null role or text is empty. Texts stay where
    they are: only ids are shuffled, and those of one conversation must fit into a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    known = turns.select("conv_id", F.struct(
        "turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("id"), F.octet_length(text).alias("bytes")).alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return known.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["id"], t["bytes"])).alias("turns"))


class Branches:
    """Children by the first byte of their path.

    Up to 16 children are searched in a list of bytes, up to 48 through an index of
    256 places, and more have a place each.
    """

    __slots__ = ("index", "kids")

    def __init__(self):
        self.index: bytearray | None = bytearray()
        self.kids: list = []

    def find(self, byte: int) -> int:
        """Place of a child in ``kids``, or -1."""
        if self.index is None:
            return byte if self.kids[byte] is not None else -1
        return self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)

    def add(self, byte: int, child: Node) -> None:
        if self.index is not None and len(self.kids) == 16 and len(self.index) == 16:
            index = bytearray(256)
            for at, known in enumerate(self.index):
                index[known] = at + 1
            self.index = index
        elif self.index is not None and len(self.kids) == 48:
            self.kids = [self.kids[at - 1] if at else None for at in self.index]
            self.index = None
        if self.index is None:
            self.kids[byte] = child
            return
        if len(self.index) == 256:
            self.index[byte] = len(self.kids) + 1
        else:
            self.index.append(byte)
        self.kids.append(child)

    def all(self) -> list[Node]:
        return self.kids if self.index is not None else [k for k in self.kids if k is not None]


class Node:
    """``path`` leads here from the parent; ``end`` is the number of the key that ends here, or -1."""

    __slots__ = ("path", "end", "branches", "upto", "low", "high", "count", "first", "leaves", "saved", "tops")

    def __init__(self, path: bytes, end: int = -1):
        self.path, self.end = path, end
        self.branches: Branches | None = None

    def add(self, child: Node) -> None:
        if self.branches is None:
            self.branches = Branches()
        self.branches.add(child.path[0], child)


def _shared(a: bytes, b: bytes) -> int:
    """The number of bytes that both begin with."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, number: int) -> None:
    node, at = root, 0
    while at < len(key):
        place = node.branches.find(key[at]) if node.branches else -1
        if place < 0:
            node.add(Node(key[at:], number))
            return
        child = node.branches.kids[place]
        if not key.startswith(child.path, at):
            same = _shared(child.path, key[at:at + len(child.path)])
            middle = Node(child.path[:same])
            node.branches.kids[place] = middle
            child.path = child.path[same:]
            middle.add(child)
            child = middle
        at += len(child.path)
        node = child
    node.end = number


class Key:
    """One distinct sequence of turns: how many conversations have it, the first of them, and a digest of all."""

    __slots__ = ("key", "sizes", "count", "first", "digest")

    def __init__(self, key: bytes, sizes: list[int], count: int, first: int, ids: str):
        self.key, self.sizes, self.count, self.first = key, sizes, count, first
        self.digest = hashlib.sha256(ids.encode())

    def add(self, count: int, first: int, ids: str) -> None:
        self.count += count
        self.first = min(self.first, first)
        self.digest.update(f",{ids}".encode())


def _digests(key: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns."""
    state = hashlib.blake2b(digest_size=ID)
    found = [state.digest()] if depth >= 0 else []
    for at in range(0, depth * ID, ID):
        state.update(key[at:at + ID])
        found.append(state.digest())
    return found


_COLUMNS = {"node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(),
            "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
            "saved_bytes": pa.int64(), "ends_sha256": pa.string()}
_SCHEMA = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_bytes long, ends_sha256 string")


def run_nodes(keys: list[Key], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Trie nodes of a run of sorted keys between the keys ``before`` and ``after``.

    Nodes that the run shares with a neighbour have a ``node`` digest, and their children a ``parent`` digest.
    """
    last = len(keys) - 1
    with_before = _shared(before, keys[0].key) // ID if before is not None else -1
    with_after = _shared(keys[last].key, after) // ID if after is not None else -1
    digests = (_digests(keys[0].key, with_before), _digests(keys[last].key, with_after))
    root = Node(b"")
    for number, k in enumerate(keys):
        insert(root, k.key, number)

    order, waiting = [], [(root, 0)]
    while waiting:
        node, at = waiting.pop()
        node.upto = at + len(node.path)
        order.append(node)
        if node.branches:
            waiting += [(kid, node.upto) for kid in node.branches.all()]

    def contribution(node: Node, depth: int) -> int:
        size = keys[node.low].sizes[depth - 1] if depth else 0
        return size * (node.count - (not (node.low == 0 and depth <= with_before)))

    for node in reversed(order):  # children before their parents
        kids = node.branches.all() if node.branches else []
        ends = [keys[node.end]] if node.end >= 0 else []
        node.low = min([k.low for k in kids] + [node.end] * len(ends))
        node.high = max([k.high for k in kids] + [node.end] * len(ends))
        node.count = sum(k.count for k in kids) + sum(e.count for e in ends)
        node.first = min([k.first for k in kids] + [e.first for e in ends])
        goes_on = node.end == last and after is not None and after.startswith(keys[last].key)
        node.leaves = sum(k.leaves for k in kids) if kids else int(not goes_on)
        node.saved = node.tops = 0  # below the node: saved bytes, and nodes that come next
        for kid in kids:
            top = (node.upto // ID) + 1
            reaches = kid.upto // ID >= top
            node.tops += (not (kid.low == 0 and top <= with_before)) if reaches else kid.tops
            node.saved += kid.saved + sum(contribution(kid, d) for d in range(top, kid.upto // ID + 1))

    out = {name: [] for name in _COLUMNS}
    waiting = [(root, 0, None, None)]
    while waiting:
        node, at, parent, parent_first = waiting.pop()
        depths = range(at // ID + 1 if at or node is not root else 0, node.upto // ID + 1)
        saved = node.saved + sum(contribution(node, d) for d in depths)
        for depth in depths:
            name = None
            if node.low == 0 and depth <= with_before:
                name = digests[0][depth]
            elif node.high == last and depth <= with_after:
                name = digests[1][depth]
            deepest = depth == node.upto // ID
            below = node.tops if deepest else int(not (node.low == 0 and depth + 1 <= with_before))
            ends = keys[node.end].digest.hexdigest() if node.end >= 0 and deepest else None
            for column, value in zip(out.values(), (name, parent, depth, node.first, None if parent else parent_first,
                                                    node.count, below, node.leaves, saved, ends)):
                column.append(value)
            saved -= contribution(node, depth)
            parent, parent_first = name, node.first
        if node.branches:
            waiting += [(kid, node.upto, parent, parent_first) for kid in node.branches.all()]
    return pa.record_batch({name: pa.array(values, _COLUMNS[name]) for name, values in out.items()})


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of sorted rows; the first and last key of the neighbouring ranges come with ``beside`` set."""
    keys: list[Key] = []
    held, part, before = 0, None, None
    for batch in batches:
        for own, beside, key, count, first, ids, sizes in zip(*(batch.column(c).to_pylist() for c in _ROW)):
            if own != part:
                if keys:
                    yield run_nodes(keys, before, None)
                keys, held, part, before = [], 0, own, None
            if keys and not beside and keys[-1].key == key:
                keys[-1].add(count, first, ids)
                continue
            if keys and (beside or len(keys) == RUN_KEYS or held > RUN_BYTES):
                yield run_nodes(keys, before, key)
                keys, held, before = [], 0, keys[-1].key
            if beside:
                before = key
            else:
                keys.append(Key(key, sizes, count, first, ids))
                held += len(key)
    if keys:
        yield run_nodes(keys, before, None)


_ROW = ["part", "beside", "key", "count", "first", "ids", "sizes"]


def prefix_nodes(talks: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations (conv_id, turns), the empty one included.

    conv_id is the smallest of the ``n_convs`` conversations that begin so, and parent_conv_id that
    of the beginning one turn shorter. ``n_leaves`` counts the beginnings in the subtree that no
    conversation continues; ``saved_bytes`` adds up, over the subtree, the bytes of text that need
    not be processed again when each node is processed once. ``ends_sha256`` is a digest of the
    ascending ids of conversations that end here, joined by commas. Conversations without turns end at
    the root. Rows without a conv_id are left out; a conv_id that comes twice counts twice. Without
    conversations there are no nodes.
    """
    spark = talks.sparkSession
    key = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), "")).alias("key")
    keyed = talks.where("conv_id is not null").select(
        "conv_id", key, F.transform("turns", lambda t: t["bytes"]).alias("sizes"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = keyed.groupBy("key", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.count("*").alias("count"), F.min("conv_id").alias("first"), ids.alias("ids"), F.first("sizes").alias("sizes"))
    rows = write_table(blocks.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "turn-keys")

    ranges = rows.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    parts = sorted(r["part"] for r in ranges.select("part").collect())  # one number for each range
    beside = spark.createDataFrame(list(zip(parts[:-1], parts[1:])), "one int, next int")
    ends = ranges.join(F.broadcast(beside), F.col("part") == F.col("one")).select(F.col("next").alias("part"), F.col("high").alias("key"))
    starts = ranges.join(F.broadcast(beside), F.col("part") == F.col("next")).select(F.col("one").alias("part"), F.col("low").alias("key"))
    own = rows.withColumn("beside", F.lit(False))
    dealt = own.unionByName(ends.union(starts).withColumn("beside", F.lit(True)), allowMissingColumns=True)
    dealt = dealt.repartition(max(len(parts), 1), "part").sortWithinPartitions("part", "key", "block")
    found = write_table(dealt.select(*_ROW).mapInArrow(_grow, _SCHEMA), "turn-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = write_table(found.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")), "turn-shared-nodes")
    upper = merged.select(F.col("node").alias("_upper"), F.col("conv_id").alias("_first"))
    below = found.where("node is null").unionByName(merged).join(upper, F.col("parent") == F.col("_upper"), "left")
    return below.select("conv_id", "depth", F.coalesce("_first", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", "saved_bytes",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
