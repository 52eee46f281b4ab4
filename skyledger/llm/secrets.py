"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal strings. The
random field finds secrets that no pattern states: it tags each token as the
begin or inside of a secret, or as outside, from the token's shape, its
neighbours and the kind of text, and decodes the best tag sequence (Viterbi).
It is fitted on a bounded sample of the corpus, where the patterns label what is
there and made-up secrets are put between the words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import LOWER, code_points, map_texts, mix, span_hashes, spans, text_bytes

#: Kinds of fixed patterns in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Documents that the random field is fitted on at most, and the longest of them in bytes.
TRAINING_ROWS, TRAINING_BYTES = 500, 50_000
#: Places that features are hashed to.
PLACES = 1 << 14
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Added to the score of OUTSIDE: secrets are much rarer in a corpus than in the sample.
CAUTION = 3.0

_TOKEN = np.ones(256, bool)
_TOKEN[:128] = False
_TOKEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *b"+/_.-"]] = True
_CLASS = np.full(256, 4, np.uint8)  # digit, hex letter, other lower case, upper case, other
_CLASS[0x30:0x3A], _CLASS[0x67:0x7B], _CLASS[0x61:0x67], _CLASS[0x41:0x5B] = 0, 2, 1, 3


class Field(NamedTuple):
    """Scores of each tag by feature place, and of each tag after another."""

    emit: np.ndarray
    move: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each pattern match, leftmost and apart within a kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and feature places (one row per feature) of each token."""
    start, end, text = spans(_TOKEN[data], bounds)
    if len(start) == 0:
        return start, end, text, np.zeros((8, 0), np.int64)
    size = end - start
    kind = _CLASS[data]
    share = []
    for k in range(5):
        count = np.concatenate([[0], np.cumsum(kind == k)])
        share.append(np.minimum(3, -(-4 * (count[end] - count[start]) // size)))
    turn = np.concatenate([[0, 0], np.cumsum(kind[1:] != kind[:-1])])
    turns = np.minimum(7, 16 * (turn[end] - turn[start + 1]) // size)
    length = np.minimum(15, np.where(size < 8, size, 5 + np.log2(size).astype(np.int64)))
    shape = length
    for s in share:
        shape = shape * 4 + s
    word = span_hashes(LOWER[data], start, end)
    previous = np.where(np.concatenate([[False], text[1:] == text[:-1]]), np.roll(word, 1), np.uint64(0))
    second = np.where(np.concatenate([[False, False], text[2:] == text[:-2]])[:len(word)], np.roll(word, 2), np.uint64(0))
    gap = data[np.maximum(start - 1, 0)].astype(np.int64)
    # Kind of text: how many of its characters are digits and signs of assignment.
    marks = np.concatenate([[0], np.cumsum((kind == 0) | (data == 0x3D))])[bounds]
    density = np.minimum(7, 64 * np.diff(marks) // np.maximum(np.diff(bounds), 1))[text]
    values = [shape, length * 8 + turns, length * 256 + gap, previous, second, density * 16 + length,
              np.concatenate([shape[1:], [0]]), np.zeros(len(start), np.int64)]
    hashed = [mix(np.asarray(v).astype(np.uint64) * np.uint64(8) + np.uint64(i)) for i, v in enumerate(values)]
    return start, end, text, (np.stack(hashed) % np.uint64(PLACES)).astype(np.int64)


def decode(score: np.ndarray, text: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The best tag of each token (Viterbi), for the tokens of many texts at once.

    A token whose score for OUTSIDE leads by more than any two moves can make up
    is outside on every best path; so paths are only followed between such tokens.
    """
    tag = np.zeros(len(score), np.int8)
    open_ = score[:, OUTSIDE] - score[:, 1:].max(axis=1) <= 2 * (move.max() - move.min())
    at = np.flatnonzero(open_)
    runs = np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) != 0)) + 1) if len(at) else []
    for run in runs:
        first, last = int(run[0]), int(run[-1])
        best = score[first] + (move[OUTSIDE] if first and text[first - 1] == text[first] else 0)
        back = []
        for t in run[1:].tolist():
            step = best[:, None] + move
            back.append(step.argmax(axis=0))
            best = step.max(axis=0) + score[t]
        if last + 1 < len(text) and text[last + 1] == text[last]:
            best = best + move[:, OUTSIDE]
        state = int(best.argmax())
        for t, came in zip(run[::-1].tolist(), back[::-1] + [None]):
            tag[t] = state
            state = int(came[state]) if came is not None else 0
    return tag


def fit(features: np.ndarray, text: np.ndarray, tag: np.ndarray, steps: int = 40, rate: float = 0.5,
        shrink: float = 1e-5, stretch: int = 32) -> Field:
    """Maximise the likelihood of ``tag`` by adaptive gradient steps.

    Token sequences are cut into stretches that are worked through side by side;
    each step runs the forward and backward sums over all of them.
    """
    place = np.arange(len(text)) - np.searchsorted(text, text)
    begins = np.flatnonzero((place % stretch == 0))
    size = np.diff(np.append(begins, len(text)))
    grid = begins[:, None] + np.arange(stretch)
    real = np.arange(stretch) < size[:, None]
    grid = np.where(real, grid, 0)
    want = np.eye(3)[tag]
    emit, move = np.zeros((PLACES, 3)), np.zeros((3, 3))
    emit_sum, move_sum = np.full((PLACES, 3), 1e-8), np.full((3, 3), 1e-8)
    pairs = real[:, 1:]
    seen = np.zeros((3, 3))
    np.add.at(seen, (tag[grid[:, :-1][pairs]], tag[grid[:, 1:][pairs]]), 1)
    for _ in range(steps):
        score = sum(emit[f] for f in features)[grid]
        score[~real] = 0
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        log_sum = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        ahead[:, 0] = score[:, 0]
        for t in range(1, stretch):
            ahead[:, t] = np.where(real[:, t, None], log_sum(ahead[:, t - 1, :, None] + move, 1) + score[:, t], ahead[:, t - 1])
        total = log_sum(ahead[:, -1], 1)
        for t in range(stretch - 2, -1, -1):
            back = log_sum(move + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], back, 0)
        chance = np.exp(ahead + behind - total[:, None, None])[real]
        joint = ahead[:, :-1, :, None] + move + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        move_grad = seen - np.exp(joint[pairs]).sum(axis=0)
        wrong = want - chance
        emit_grad = np.stack([sum(np.bincount(f, wrong[:, k], PLACES) for f in features) for k in range(3)], axis=1)
        emit_grad -= shrink * len(text) * emit
        for value, grad, past in ((emit, emit_grad, emit_sum), (move, move_grad, move_sum)):
            past += grad**2
            value += rate * grad / np.sqrt(past)
    return Field(emit, move)


def _planted(text: str, rng: np.random.Generator) -> tuple[str, list[tuple[int, int]]]:
    """The text with made-up secrets between its words, and where they are.

    Half of them follow a name that tells what comes, as in ``login: ...``. The others
    follow any word of the text, stand alone, or begin with a short mark as keys of
    many services do, so that the field learns their shape as well.
    """
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    names = ("password", "passwd", "secret", "token", "api_key", "key", "credential", "bearer", "private key", "pwd", "login")
    out, where, size = [], [], 0
    words = re.split(r"(\s+)", text)
    for i, word in enumerate(words):
        if i % 2 == 0 and word and rng.random() < 0.01:
            name, joint = names[rng.integers(len(names))], (" = ", ": ", "=", " ", ' "', " is ")[rng.integers(6)]
            alphabet = letters[:62] if rng.random() < 0.5 else letters
            secret = "".join(rng.choice(alphabet, rng.integers(16, 48)))
            form = rng.random()
            lead = f"{name if form < 0.5 else words[rng.integers(len(words) // 2 + 1) * 2]}{joint}" if form < 0.65 else ""
            if form > 0.8:
                secret = "".join(rng.choice(letters[26:52], rng.integers(2, 6))) + "_-"[rng.integers(2)] + secret
            where.append((size + len(lead), size + len(lead) + len(secret)))
            out.append(f"{lead}{secret} ")
            size += len(out[-1])
        out.append(word)
        size += len(word)
    return "".join(out), where


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS, seed: int = 5) -> Field:
    """Fit the random field on at most ``max_rows`` documents, chosen by a hash of their id.

    Only texts of up to TRAINING_BYTES are learned from, one for each id. Without any, nothing is tagged.
    """
    known = docs.select(F.col("doc_id").alias("_id"), "text").where((F.octet_length("text") <= TRAINING_BYTES) & F.col("_id").isNotNull())
    ids = known.select("_id").distinct().orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    chosen = known.join(F.broadcast(ids), "_id").groupBy("_id").agg(F.min("text").alias("text"))
    return learn([row["text"] for row in sorted(chosen.toLocalIterator())], seed)


def learn(found: list[str], seed: int = 5) -> Field:
    """Fit the random field on texts that get made-up secrets."""
    rng = np.random.default_rng(seed)
    texts, secret = [], []
    for text in found:
        text, planted = _planted(text, rng)
        known = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        texts.append(text)
        secret.append(planted + known + [(s, e) for s, k, e in pattern_spans(text) if k])
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    start, end, owner, features = tokens(data, bounds)
    if len(start) == 0:
        return Field(np.eye(1, 3).repeat(PLACES, axis=0), np.zeros((3, 3)))
    points = code_points(data)
    tag = np.zeros(len(start), np.int64)
    for i, found in enumerate(secret):
        low, high = np.searchsorted(owner, [i, i + 1])
        first, last = (points[x[low:high]] - points[bounds[i]] for x in (start, end))
        for s, e in found:  # every token that shares a character with the secret
            hit = low + np.arange(np.searchsorted(last, s, side="right"), np.searchsorted(first, e))
            tag[hit] = INSIDE
            tag[hit[:1]] = BEGIN
    return fit(features, owner, tag)


def find(texts: pa.Array, field: Field) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of every secret of each text, in code points.

    All pattern matches are kept; the random field adds what overlaps none of them.
    """
    out = [pattern_spans(t or "") for t in texts.to_pylist()]
    data, bounds = text_bytes(texts)
    start, end, text, features = tokens(data, bounds)
    if len(start) == 0:
        return out
    score = sum(field.emit[f] for f in features)
    score[:, OUTSIDE] += CAUTION
    tag = decode(score, text, field.move)
    hit = np.flatnonzero(tag)
    if len(hit):
        points = code_points(data)
        joined = (tag[hit] == INSIDE) & (np.diff(hit, prepend=-2) == 1) & (np.diff(text[hit], prepend=-1) == 0)
        for group in np.split(hit, np.flatnonzero(~joined)[1:]):
            own = text[group[0]]
            s, e = (int(points[x] - points[bounds[own]]) for x in (start[group[0]], end[group[-1]]))
            if all(e <= a or s >= b for a, _, b in out[own]):
                out[own].append((s, 3, e))
    return [sorted(x) for x in out]


def scan(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id and ``secrets`` (kind, start, end; code points, end exclusive) of every row.

    Null and empty texts have none. Spans come by start, then by the order of KINDS.
    """
    known = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in find(batch.column("text"), known.value)]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(found, kind)})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work,
                     "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def mask(docs: DataFrame, field: Field, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; n_chars, if there, follows the text."""
    known = docs.sparkSession.sparkContext.broadcast(field)

    def clean(text: str | None, found: list[tuple[int, int, int]]) -> str | None:
        out, at = [], 0
        for start, _, end in found:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return text if not found else "".join(out) + text[at:]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find(batch.column("text"), known.value)
        if not any(found):
            return batch
        texts = [clean(t, x) for t, x in zip(batch.column("text").to_pylist(), found)]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))

    cleaned = map_texts(docs, work, docs.schema)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
