"""Vector codes, quality ranking and the trie of turns, on small made-up rows and against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import ranking, turn_trie, vector_codes


def coded_by_brute_force(rows, parts=16, entries=64, rounds=2):
    """(key, code, error) of each (key, vector), every part compared with every entry, and the codebooks."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    start = sorted(kept)[:entries]
    books = [[tuple(v[p * width:(p + 1) * width]) for _, v in start] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for turn in range(rounds + 1):
        found, members = [], defaultdict(list)
        for k, v in kept:
            chosen = [nearest(v[p * width:(p + 1) * width], books[p]) for p in range(parts)]
            found.append((k, bytes(i for _, i in chosen), sum(d for d, _ in chosen)))
            for p, (_, i) in enumerate(chosen):
                members[p, i].append(v[p * width:(p + 1) * width])
        if turn < rounds:
            for (p, i), own in members.items():
                books[p][i] = tuple(sum(x) // len(own) for x in zip(*own))
    return Counter(found), books


@pytest.fixture(scope="module")
def vectors(spark):
    chance = random.Random(2)
    rows = [(i, [round(chance.gauss(0, 0.2), 2) for _ in range(8)]) for i in range(300)]
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] + [0.0] * 7), rows[0], rows[7], rows[7]]
    rows += [(400 + i, rows[3][1]) for i in range(100)]  # one vector that many rows share
    return rows


def test_vector_codes_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "RUN", 50)
    df = spark.createDataFrame([(i, v, "x", None) for i, v in vectors], "vec_id long, embedding array<double>, code string, steps int")
    codes, books = vector_codes.encode(df, parts=4, entries=10)
    want, want_books = coded_by_brute_force(vectors, parts=4, entries=10)
    rows = codes.collect()
    assert Counter((r.vec_id, bytes(r.code), r.error) for r in rows) == want
    assert books.tolist() == [[list(e) for e in book] for book in want_books]
    one = next(r for r in rows if r.vec_id == 5)
    steps = np.floor(np.array(vectors[5][1]) * 256)
    assert ((steps - vector_codes.decode(one.code, books) * 256) ** 2).sum() == one.error


def test_vector_codes_of_few_or_no_rows(spark, vectors):
    df = spark.createDataFrame(vectors[:3], "vec_id long, embedding array<float>")
    codes, books = vector_codes.encode(df, parts=4)
    assert books.shape == (4, 3, 2) and sum(r.error for r in codes.collect()) == 0
    assert vector_codes.encode(df.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="8 components"):
        vector_codes.encode(df, parts=3)


def test_ranking_finds_held_out_junk(spark):
    chance = random.Random(6)
    words = ["lora", "mitun", "tadek", "verpol", "quosi", "néra", "solin", "bar", "fen", "ost"]
    prose = lambda: " ".join(chance.choice(words) + chance.choice(["", "a", "es", "um", "ix"]) for _ in range(chance.randint(30, 200))) + "."
    spoil = [lambda t: t.upper(), lambda t: t.replace(" ", "### "), lambda t: " ".join([t.split()[0]] * 40), lambda t: t.replace(" ", " | ")]
    texts = [prose() if i % 3 else spoil[i // 3 % 4](prose()) for i in range(900)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "x " * 300_000), (0, texts[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900) if i % 5] + [(None, 1), (3, None)], "doc_id long, label int")
    model = ranking.train(docs, labels)
    got = ranking.score(docs, model).collect()
    held = [r for r in got if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert len(got) == 904 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert {r.predicted for r in got if r.doc_id == 902} == {0}
    for none in (labels.limit(0), labels.where("label = 1")):  # nothing to compare: every text passes
        assert {r.predicted for r in ranking.score(docs, ranking.train(docs, none)).collect()} == {1}
    assert ranking.score(docs.limit(0), model).count() == 0


def test_ranking_learns_from_every_pair_of_labelled_texts(spark):
    chance = random.Random(4)
    texts = [" ".join(chance.choice(["lora", "mitun", "Ta9", "vo.", "#", "qu"]) for _ in range(chance.randint(3, 12))) for _ in range(21_000)]
    good = np.array([chance.random() > 0.002 * (1 + 5 * t.count("#")) for t in texts])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(map(int, good))], "doc_id long, label int")
    model = ranking.train(docs, labels)
    steps = ranking._steps(ranking.measures(pa.array(texts)), model.cuts)
    score = ranking._sums(steps, model.weights)
    # At the least loss of all pairs, its slope is zero for every weight.
    pairs = np.exp(score[~good][:, None] - score[good])
    slope = ranking.PENALTY * model.weights
    for m, k in np.ndindex(slope.shape):
        has = steps[:, m] == k
        slope[m, k] += (pairs.sum(axis=1) @ has[~good] - pairs.sum(axis=0) @ has[good]) / pairs.size
    assert np.abs(slope).max() < 1e-3
    assert abs((score < model.line).sum() - (~good).sum()) <= (score == model.line).sum()


def nodes_by_brute_force(talks):
    """All columns of every node, from each conversation's list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    kids = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in kids
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1].encode()) if p else 0
    return Counter((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), kids[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, own in members.items())


@pytest.mark.parametrize("run_keys, partitions, block", [(20_000, 1, 65_536), (3, 5, 7), (1, 8, 1)])
def test_trie_equals_brute_force(spark, monkeypatch, run_keys, partitions, block):
    monkeypatch.setattr(turn_trie, "RUN_KEYS", run_keys)
    monkeypatch.setattr(turn_trie, "BLOCK", block)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chance = random.Random(8)
    # Made-up chats; a third of them are the same, and some continue others.
    same = [("user", "hello"), ("assistant", "hi"), ("user", "bye")]
    talks = {i: same if i % 3 == 0 else [(chance.choice("ua"), chance.choice(["é", "yes", "no", ""])) for _ in range(chance.randint(1, 6))]
             for i in range(200)}
    talks |= {200: same[:1], 201: same + same, 202: [("u", str(i)) for i in range(300)], 203: [("u", str(i)) for i in range(299)]}
    talks |= {1000 + i: [("u", f"opening {i}")] for i in range(70)}
    rows = [(c, None if at == 0 else at, role or None, text or None, 1) for c, turns in talks.items() for at, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    df = turn_trie.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key int"))
    silent = spark.createDataFrame([(999, [])], df.schema)
    talks[999] = []
    try:
        got = Counter(map(tuple, turn_trie.prefix_nodes(df.union(silent)).collect()))
        assert got == nodes_by_brute_force(talks)
        assert turn_trie.prefix_nodes(df.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_branches_find_children_in_every_layout():
    node = turn_trie.Branches()
    order = random.Random(1).sample(range(256), 256)
    for n, byte in enumerate(order):
        node.add(byte, turn_trie.Node(bytes([byte])))
        assert all((node.find(b) >= 0) == (b in order[:n + 1]) for b in range(256))
        assert sorted(k.path[0] for k in node.all()) == sorted(order[:n + 1])
        assert all(node.kids[node.find(b)].path == bytes([b]) for b in order[:n + 1])
