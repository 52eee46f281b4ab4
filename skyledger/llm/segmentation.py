"""Sampled SentencePiece segmentations without replacement.

All ways to cut a word into pieces of the vocabulary form a lattice, and a text is
a row of such lattices. White space belongs to them, so that the pieces give back
the text as it was: a word begins with the spaces before it, and a line break or
tab that no piece holds stands alone. Adding Gumbel noise to the log probability of every
segmentation and taking the k best draws k distinct ones without replacement.
The search is A-star over perturbed scores: a partial segmentation carries the
best perturbed score of all its completions, so the first path is drawn straight
through, and each further one leaves an earlier path where the best score of
what was passed over is highest.

The file's pieces are ranked by how common they are; a piece of rank r weighs
about 1/r. Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import map_texts, mix, span_hashes, text_bytes

#: What pieces have in place of a space. In the lattice it is a space again, and a
#: text's own character of this kind becomes bytes.
MARK = "▁"
SPACE = 0x20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = -1  # edge of a character that the vocabulary lacks
_RARE = 20.0


class Vocabulary:
    """Pieces by the hash of their bytes; every beginning of a piece is listed too.

    ``alone`` marks the ASCII characters that no piece holds.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.zeros(256, np.int32)
        self.alone = np.arange(256) < 128
        starts: dict[int, dict[int, int]] = {}
        for i in range(self.model.GetPieceSize()):
            piece = self.model.IdToPiece(i)
            if self.model.IsByte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not (self.model.IsControl(i) or self.model.IsUnknown(i)):
                value, raw = 0, piece.replace(MARK, " ").encode()
                self.alone[list(raw)] = False
                for size, byte in enumerate(raw, 1):
                    value = (value * int(_STEP) + byte + 1) % 2**64
                    starts.setdefault(size, {}).setdefault(value, _BYTES)
                starts[len(raw)][value] = i
        self.starts = [(np.array(keys, np.uint64), np.array([found[k] for k in keys], np.int32))
                       for _, found in sorted(starts.items()) for keys in [sorted(found)]]


class Lattice:
    """Edges of the lattices of many words, grouped by the place where they start.

    ``chance`` is the probability of an edge among those of its place, over all completions.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        end = np.repeat(bounds[1:], np.diff(bounds))
        at, value = np.flatnonzero((data & 0xC0) != 0x80), np.uint64(0)
        opening, source, target, piece = at, [], [], []
        for size, (keys, ids) in enumerate(vocabulary.starts, 1):
            inside = at + size <= end[at]
            at = at[inside]
            value = (value[inside] if size > 1 else value) * _STEP + data[at + size - 1] + np.uint64(1)
            slot = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
            known = keys[slot] == value
            at, value, found = at[known], value[known], ids[slot[known]]
            whole = found != _BYTES
            source.append(at[whole])
            target.append(at[whole] + size)
            piece.append(found[whole])
            if len(at) == 0:
                break
        following = np.minimum(np.append(opening[1:], len(data)), end[opening]) if len(opening) else opening
        single = np.concatenate(source) * 8 + np.minimum(np.concatenate(target) - np.concatenate(source), 7)
        lacking = ~np.isin(opening * 8 + following - opening, single)
        self.source = np.concatenate([*source, opening[lacking]])
        self.target = np.concatenate([*target, following[lacking]])
        self.piece = np.concatenate([*piece, np.full(int(lacking.sum()), _BYTES, np.int32)])
        # Edges come in a few sorted runs, which a stable sort merges; later sorts find them almost in order.
        order = np.argsort(self.source, kind="stable")
        self.source, self.target, self.piece = self.source[order], self.target[order], self.piece[order]
        weight = np.where(self.piece == _BYTES, -_RARE, -np.log(np.maximum(self.piece, 1)))
        # Sums over all completions, from the ends of the words towards their beginnings.
        left = end[self.source] - self.source
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        total = np.zeros(len(data) + 1)
        for rows in np.split(order, np.flatnonzero(np.diff(left[order])) + 1) if len(order) else []:
            from_ = self.source[rows]
            first = np.flatnonzero(np.append(True, from_[1:] != from_[:-1]))
            # A word's last place and the next word's first are one index: an end counts as complete.
            to = self.target[rows]
            rest = np.where(to == end[from_], 0.0, total[to])
            total[from_[first]] = np.logaddexp.reduceat(weight[rows] + rest, first)
        rest = np.where(self.target == end[self.source], 0.0, total[self.target])
        chance = np.exp(weight + rest - total[self.source])
        order = np.argsort(self.source + 0.5 * (1 - np.minimum(chance, 1)), kind="stable")
        self.source, self.target, self.piece = self.source[order], self.target[order], self.piece[order]
        self.chance = chance[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.source, minlength=len(data)))])

    def draw(self, place: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """An edge from each place, by its chance; the likeliest come first and are mostly taken."""
        edge, last = self.first[place], self.first[place + 1] - 1
        going = np.flatnonzero((uniform >= self.chance[edge]) & (edge < last))
        left = uniform[going]
        while len(going):
            left = left - self.chance[edge[going]]
            edge[going] += 1
            more = (left >= self.chance[edge[going]]) & (edge[going] < last[going])
            going, left = going[more], left[more]
        return edge

    def paths(self, start: np.ndarray, end: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges of one drawn path for each word, in order, and the number of each word's edges."""
        who, place, found, step = np.arange(len(start)), start, [], 0
        while len(who):
            edge = self.draw(place, _uniform(seed[who] + np.uint64(step)))
            found.append((who, edge))
            target = self.target[edge]
            going = target < end[who]
            who, place, step = who[going], target[going], step + 1
        size = np.zeros(len(start), np.int64)
        for who, _ in found:
            size[who] += 1
        first, path = np.cumsum(size) - size, np.empty(int(size.sum()), np.int64)
        for step, (who, edge) in enumerate(found):
            path[first[who] + step] = edge
        return path, size


def _uniform(key: np.ndarray) -> np.ndarray:
    return ((mix(key * _STEP) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def _below(place: np.ndarray, limit: float, key: np.ndarray) -> np.ndarray:
    """Gumbel draws around ``place`` (log mass) that stay below ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isfinite(place), place - np.log(np.exp(place - limit) - np.log(_uniform(key))), -np.inf)


class _Path:
    """One segmentation, with the best perturbed score of what each step passed over."""

    def __init__(self, edge: np.ndarray, size: np.ndarray, chance: np.ndarray, score: float, shared: int, key: np.ndarray):
        self.edge, self.size, self.score = edge, size, score
        steps = np.log(chance)
        self.before = np.cumsum(steps) - steps
        self.log_chance = float(steps.sum())
        with np.errstate(divide="ignore"):
            rest = self.before + np.log(np.where(chance > 1 - 1e-12, 0.0, 1 - chance))
        rest[:shared] = -np.inf
        self.branch = _below(rest, score, key + np.arange(len(edge), dtype=np.uint64))
        self.used: dict[int, list[int]] = {}


def _distinct(lattice: Lattice, rounds: list[tuple[np.ndarray, np.ndarray]], stop: np.ndarray,
              key: np.ndarray) -> tuple[list[_Path], float]:
    """Distinct segmentations of one text, best first, and the score of the next one.

    ``rounds`` has independent drawn paths (edges, edges per word) of all its
    words, ``stop`` where each word ends in the lattice.
    """
    salt = lambda i: mix(key + np.uint64(i))
    edge, size = rounds[0]
    paths = [_Path(edge, size, lattice.chance[edge], -np.log(-np.log(_uniform(salt(1))[0])), 0, salt(2))]
    while True:
        tops = [p.branch.max(initial=-np.inf) for p in paths]
        score, parent, number = max(tops), paths[int(np.argmax(tops))], len(paths)
        if number == len(rounds) or score == -np.inf:
            return paths, score
        at = int(parent.branch.argmax())
        word = int(np.searchsorted(np.cumsum(parent.size), at, side="right"))
        place = lattice.source[parent.edge[at]]
        option = int(lattice.first[place])
        used = parent.used.setdefault(at, [int(parent.edge[at])])
        chance = lattice.chance[option:lattice.first[place + 1]].copy()
        chance[np.array(used) - option] = 0.0
        draw = lambda i: _uniform(salt(1000 + 4099 * number + i))
        fresh = np.flatnonzero(chance)
        pick = np.searchsorted(np.cumsum(chance[fresh]), draw(0)[0] * chance.sum(), side="right")
        taken = [option + int(fresh[min(int(pick), len(fresh) - 1)])]
        used.append(taken[0])
        left = chance.sum() - lattice.chance[taken[0]]
        mass = parent.before[at] + np.log(left) if left > 1e-12 else -np.inf
        parent.branch[at] = _below(np.array([mass]), score, salt(3 + number))[0]
        # The rest of this word is drawn step by step; all later words come from a fresh round.
        while lattice.target[taken[-1]] < stop[word]:
            taken.append(int(lattice.draw(lattice.target[taken[-1:]], draw(len(taken)))[0]))
        edges, sizes = rounds[number]
        own = at - int(parent.size[:word].sum()) + len(taken)
        size = np.concatenate([parent.size[:word], [own], sizes[word + 1:]])
        edge = np.concatenate([parent.edge[:at], taken, edges[int(sizes[:word + 1].sum()):]]).astype(np.int64)
        paths.append(_Path(edge, size, lattice.chance[edge], score, at + 1, salt(5000 + 4099 * number)))


def text_words(texts: pa.Array, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, and start, end and text number of the words that they consist of.

    As the vocabulary expects, each text that is not empty gets one space more in front.
    """
    data, bounds = text_bytes(texts)
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], SPACE)
    bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
    space, single = data == SPACE, alone[data]
    opens = space | single
    opens[1:] = (space[1:] & ~space[:-1]) | single[1:] | single[:-1]
    opens[bounds[:-1][filled]] = True
    start = np.flatnonzero(opens)
    return data, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(bounds, start, side="right") - 1


def segment(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, up to ``samples`` segmentations: ids, log probability, log inclusion probability."""
    data, start, end, text = text_words(texts, vocabulary.alone)
    _, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [raw[s:e] for s, e in zip(start[first].tolist(), end[first].tolist())]
    limits = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    if words:
        lattice = Lattice(vocabulary, np.frombuffer(b"".join(words), np.uint8), limits)
    keys = mix(keys.astype(np.uint64) + _STEP)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    number = (np.arange(len(text)) - cuts[text]).astype(np.uint64)
    seed = mix(keys[text] + number)
    rounds = [lattice.paths(limits[which], limits[which + 1], mix(seed + np.uint64(i))) if words else None
              for i in range(samples)]
    parts = [np.concatenate([[0], np.cumsum(size)])[cuts] for _, size in rounds] if words else []
    out = []
    for i, (low, high) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if low == high:
            out.append([(np.zeros(0, "<i4"), 0.0, 0.0)])
            continue
        own = [(edge[p[i]:p[i + 1]], size[low:high]) for (edge, size), p in zip(rounds, parts)]
        found, following = _distinct(lattice, own, limits[which[low:high] + 1], keys[i:i + 1])
        out.append([(_ids(p.edge, lattice, vocabulary), p.log_chance, _inclusion(p.log_chance - following))
                    for p in found])
    return out


def _inclusion(lead: float) -> float:
    """log(1 - exp(-exp(lead))): the chance that a segmentation is among the samples."""
    return lead if lead < -30 else float(np.log(-np.expm1(-np.exp(min(lead, 700.0)))))


def _ids(edge: np.ndarray, lattice: Lattice, vocabulary: Vocabulary) -> np.ndarray:
    piece = lattice.piece[edge]
    lacking = np.flatnonzero(piece == _BYTES)
    if len(lacking) == 0:
        return piece.astype("<i4")
    size = np.ones(len(edge), np.int64)
    size[lacking] = lattice.target[edge[lacking]] - lattice.source[edge[lacking]]
    first, count = (np.cumsum(size) - size)[lacking], size[lacking]
    inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    ids = np.repeat(piece, size)
    ids[np.repeat(first, count) + inside] = vocabulary.byte_ids[
        lattice.data[np.repeat(lattice.source[edge[lacking]], count) + inside]]
    return ids.astype("<i4")


def decode(ids: bytes, vocabulary: Vocabulary) -> str:
    """The text of a segmentation, as it was."""
    return vocabulary.model.decode(np.frombuffer(ids, "<i4").tolist())


_VOCABULARY: dict[int, Vocabulary] = {}


def sample(docs: DataFrame, tokenizer: bytes, samples: int = 2) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every row of ``docs``, drawn without replacement.

    ``sample`` counts from 1, the highest perturbed score; ``ids`` holds little-endian
    32-bit ids; log_chance is the segmentation's log probability and log_inclusion
    that of being drawn at all, by which estimates are weighted. The draws depend
    only on doc_id and text. Null and empty texts have one segmentation without ids;
    a null doc_id draws like 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if hash(model.value) not in _VOCABULARY:
            _VOCABULARY[hash(model.value)] = Vocabulary(model.value)
        ids = batch.column("doc_id")
        found = segment(batch.column("text"), ids.fill_null(0).to_numpy(), _VOCABULARY[hash(model.value)], samples)
        count = [len(x) for x in found]
        rows = [r for x in found for r in x]
        return pa.record_batch({
            "doc_id": ids.take(pa.array(np.repeat(np.arange(len(found)), count))),
            "sample": pa.array([i + 1 for n in count for i in range(n)], pa.int32()),
            "ids": pa.array([r[0].tobytes() for r in rows], pa.binary()),
            "log_chance": pa.array([r[1] for r in rows], pa.float64()),
            "log_inclusion": pa.array([r[2] for r in rows], pa.float64())})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work,
                     "doc_id long, sample int, ids binary, log_chance double, log_inclusion double", size=4_000_000)
