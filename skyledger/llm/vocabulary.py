"""Public tokenizer files inside tasks, with a cache of the words already encoded.

A file is read where the job starts and its bytes are sent to the tasks, so the
executors need no copy of it. Words are the stretches between ASCII white space;
the tokenizers here never join text across such a gap.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from skyledger.llm.batches import SPACES, span_hashes, spans

#: Words remembered by one Python worker before it starts anew.
CACHE_WORDS = 1_500_000


def read_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def word_encoder(model: bytes) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """For a ``tokenizers`` file: words to (ids of all words, ids per word)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode_batch(
            [words[i:i + 1000] for i in range(0, len(words), 1000)], is_pretokenized=True, add_special_tokens=False)
        ids = [np.array(x.ids, np.int32) for x in found]
        count = [np.bincount(np.array(x.word_ids, np.int64), minlength=min(1000, len(words) - 1000 * i))
                 for i, x in enumerate(found)]
        return np.concatenate(ids), np.concatenate(count)

    return encode


def piece_encoder(model: bytes) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """The same for a ``sentencepiece`` file."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = processor.encode(words, num_threads=1)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.int32, int(count.sum())), count

    return encode


class WordIds:
    """Ids of every word of a batch; each distinct word is encoded once per worker."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.key, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.int32), 0

    def _learn(self, key: np.ndarray, words: list[str]) -> None:
        if len(self.key) + len(key) > CACHE_WORDS:
            self._forget()
        ids, size = self.encode(words)
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
        self.pool[self.used:self.used + len(ids)] = ids
        place = np.searchsorted(self.key, key)
        self.key = np.insert(self.key, place, key)
        self.at = np.insert(self.at, place, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.used += len(ids)

    def of(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, ids per word, and each word's text number."""
        start, end, text = spans(~SPACES[data], bounds)
        key, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(key) == 0:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), text
        known = np.zeros(len(key), bool)
        if len(self.key):
            known = self.key[np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)] == key
        if not known.all():
            if len(self.key) + len(key) > CACHE_WORDS:
                self._forget()
                known[:] = False
            raw, new = data.tobytes(), first[~known]
            self._learn(key[~known], [raw[s:e].decode() for s, e in zip(start[new].tolist(), end[new].tolist())])
        place = np.searchsorted(self.key, key)[which]
        size, at = self.size[place], self.at[place]
        before = np.cumsum(size) - size
        return self.pool[np.arange(int(size.sum())) + np.repeat(at - before, size)], size, text
