"""Quality rules: repetition, and how a public tokenizer copes with a text.

A tokenizer learned from ordinary prose cuts such prose into long, varied
tokens. Symbol clutter, codes and garbled encodings need more tokens for each
character, fall back to single bytes or use few distinct tokens. A row of symbols
may be one token, so letters and digits are also set against the tokens. What is
ordinary differs between languages, so each language has its own band, set by
the quartiles over all of its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import NOT_ALNUM, SPACES, code_points, map_texts, mix, span_hashes, spans, text_bytes, write_table
from skyledger.llm.vocabulary import WordIds, piece_encoder

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Ids of single bytes in the vocabulary.
BYTE_IDS = (3, 259)
WINDOW = 5
SHARES = 256

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
RATIOS = ("chars_per_token", "byte_share", "token_entropy", "letters_per_token")

#: For each ratio: whether texts below and above its band fail, and the least
#: quartile distance that counts, which keeps the band of a uniform group open.
SIDES = {"chars_per_token": (True, True, 0.04), "byte_share": (False, True, 0.04), "token_entropy": (True, False, 0.3),
         "letters_per_token": (True, False, 0.04)}
#: Tokens at which a band is wider by the square root of two than that of a long text.
SHORT = 50


def repeated(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, key) pairs in order: which occur again or before, and which occur before."""
    both = mix(key + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    any_other, earlier = np.zeros(len(both), bool), np.zeros(len(both), bool)
    earlier[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return any_other | earlier, earlier


def repeated_words(text: np.ndarray, word: np.ndarray, n_texts: int, window: int = WINDOW) -> np.ndarray:
    """Words of each text inside a window of words that the text holds twice or more."""
    count = len(word) - window + 1
    if count <= 0:
        return np.zeros(n_texts, np.int64)
    key = np.zeros(count, np.uint64)
    for i in range(window):
        key = mix(key + word[i:i + count])
    inside = text[:count] == text[window - 1:]
    at = np.flatnonzero(inside)
    at = at[repeated(text[at], key[at])[0]]
    covered = np.bincount(at, minlength=len(word) + 1) - np.bincount(at + window, minlength=len(word) + 1)[:len(word) + 1]
    return np.bincount(text[np.cumsum(covered[:len(word)]) > 0], minlength=n_texts)


def measure(texts: pa.Array, words: WordIds) -> dict[str, np.ndarray]:
    """The counts and ratios of each text; ratios of a text without tokens are 0."""
    n = len(texts)
    data, bounds = text_bytes(texts)
    start, end, text = spans(~SPACES[data], bounds)
    points = code_points(data)
    out = {"n_words": np.bincount(text, minlength=n),
           "word_chars": np.bincount(text, points[end] - points[start], n),
           "n_symbols": np.bincount(np.searchsorted(bounds, np.flatnonzero(SYMBOLS[data]), side="right") - 1, minlength=n)}
    line_start, line_end, line_text = spans(data != 0x0A, bounds)
    filled = np.searchsorted(start, line_start) < np.searchsorted(start, line_end)
    lines = span_hashes(data, line_start, line_end)[filled]
    out["n_dup_lines"] = np.bincount(line_text[filled][repeated(line_text[filled], lines)[1]], minlength=n)
    out["n_repeat_words"] = repeated_words(text, span_hashes(data, start, end), n)
    # Characters outside ASCII count as letters.
    letters = np.concatenate([[0], np.cumsum(~NOT_ALNUM[data] & ((data & 0xC0) != 0x80))])
    ids, size, _ = words.of(data, bounds)
    tokens = np.bincount(text, size, n)
    some = np.maximum(tokens, 1)
    owner = np.repeat(text, size)
    pair, times = np.unique(owner.astype(np.int64) << 32 | ids, return_counts=True)
    share = times / some[pair >> 32]
    return out | {"n_tokens": tokens, "chars_per_token": out["word_chars"] / some,
                  "byte_share": np.bincount(owner[(ids >= BYTE_IDS[0]) & (ids < BYTE_IDS[1])], minlength=n) / some,
                  "token_entropy": np.bincount(pair >> 32, -share * np.log2(share), n),
                  "letters_per_token": np.diff(letters[bounds]) / some}


def measures(docs: DataFrame, tokenizer: bytes, group: str = "lang") -> DataFrame:
    """doc_id, ``grp`` (the language or script in column ``group``), COUNTS and RATIOS of every row."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)
    held: dict[str, WordIds] = {}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = held.setdefault("words", None) or WordIds(piece_encoder(model.value))
        held["words"] = words
        found = measure(batch.column("text"), words)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "grp": batch.column("grp")}
                               | {c: found[c].astype(np.int64) for c in COUNTS} | {r: found[r] for r in RATIOS})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("grp"), "text")
    return map_texts(rows, work, ", ".join(["doc_id long", "grp string", *(f"{c} long" for c in COUNTS),
                                            *(f"{r} double" for r in RATIOS)]))


def judge(docs: DataFrame, tokenizer: bytes, group: str = "lang", width: float = 3.0) -> DataFrame:
    """Measures of every row, ``base_failed`` and ``kept``.

    A text fails the base rules with under 10 words, or with over a fifth of its
    words in repeated windows. Others are kept unless a ratio lies outside the band
    of the text's group: the median, and ``width`` times the quartile distance to
    either side. Bands widen for short texts, whose ratios scatter more. Null texts
    have no words; null groups form a group.
    """
    found = write_table(measures(docs, tokenizer, group), "quality")
    quartiles = [F.percentile_approx(r, [0.25, 0.5, 0.75], 1000).alias(f"{r}_q") for r in RATIOS]
    bands = found.where("n_words >= 10").groupBy(F.col("grp").alias("band_of")).agg(*quartiles)
    fits = F.lit(True)
    for ratio, (low, high, least) in SIDES.items():
        q = F.col(f"{ratio}_q")
        room = width * F.greatest(q[2] - q[0], F.lit(least)) * F.sqrt(1 + SHORT / F.greatest("n_tokens", F.lit(1)))
        fits &= (F.col(ratio) >= q[1] - room) if low else F.lit(True)
        fits &= (F.col(ratio) <= q[1] + room) if high else F.lit(True)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # One language may hold most texts: its rows are dealt to SHARES tasks, each with a copy of the bands.
    bands = bands.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64("doc_id", "n_words", "n_tokens"), F.lit(SHARES)).cast("int")
    return (found.join(bands, (F.col("grp") == F.col("band_of")) & (share == F.col("copy")), "left")
            .select("doc_id", F.col("grp").alias("group"), *COUNTS, *RATIOS, failed.alias("base_failed"),
                    (~failed & F.coalesce(fits, F.lit(True))).alias("kept")))
