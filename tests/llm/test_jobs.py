"""Every column of corpus jobs against plain Python over whole tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from skyledger.llm import fingerprints, jobs


def _in_order(docs):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("code", F.xxhash64("text")).collect()
    return sorted(rows, key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.code))


@pytest.mark.parametrize("range_bytes", [50, 10**9])
def test_every_text_meets_its_successor(spark, range_bytes):
    # Made-up rows: a third without an id, a third with one id, among them equal texts.
    docs = spark.createDataFrame([(None if i % 3 == 0 else 7 if i % 3 == 1 else i - 50, f"text {i % 80}" if i % 11 else None)
                                  for i in range(300)], "doc_id long, text string").repartition(5)
    rows = _in_order(docs)
    want = sorted((str(r.doc_id), f"{r.text}|{following.text}") for r, following in zip(rows, rows[1:] + rows[:1]))
    got = fingerprints.compare_with_next(docs, lambda text, following: f"{text}|{following}", range_bytes)
    assert sorted((str(r.doc_id), r.edited_text) for r in got.collect()) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_fingerprints(spark, data_root, scale):
    rows = _in_order(spark.read.parquet(f"{data_root}/{scale}/documents.parquet"))
    want = {}
    for r, following in zip(rows, rows[1:] + rows[:1]):
        n = len(r.text) // 3
        edited = r.text[:len(r.text) - n] + following.text[:n]
        want[r.doc_id] = (len(r.text), hashlib.sha256(edited.encode()).hexdigest(), edited == r.text, following.text == r.text)
    got = jobs.document_fingerprints(spark, f"{data_root}/{scale}").collect()
    assert len(got) == len(rows)
    for r in got:
        n_chars, sha256, same, same_next = want[r.doc_id]
        assert (r.n_chars, r.edited_sha256) == (n_chars, sha256)
        assert (r.fingerprint == r.edited_fingerprint) == same
        assert 0 <= min(r.near_edited, r.near_next) and (r.near_edited == 1 or not same) and (r.near_next == 1 or not same_next)
