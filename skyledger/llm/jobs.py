"""Jobs over the tables of a folder: each applies one operator to a whole table.

Every job takes (spark, tables_dir) and returns one row per document, piece or
page with compact columns (ids, counts, digests); the operators themselves
return texts, spans and models.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (fingerprints, licenses, packing, quality, ranking, repeats, secrets, segmentation, simhash,
                           toxicity, url_filter, vector_codes as vector_codes_of, vocabulary)
from skyledger.llm.batches import write_table

#: Hosts and paths whose pages may or may not be used.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the ids is held out of training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack(_table(spark, tables_dir, "documents"), vocabulary.read_file("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL; unlisted pages may."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, tables_dir, "pages"), listed)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document, of an edit of it that ends like the next
    document begins, and how alike they are."""

    def splice(text: str, following: str) -> str:
        cut = len(text) // 3
        return text[:len(text) - cut] + following[:cut]

    found = fingerprints.compare_with_next(_table(spark, tables_dir, "documents"), splice)
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for each document, and which documents are kept."""
    found = quality.judge(_table(spark, tables_dir, "documents"), vocabulary.read_file("piece_bpe_32k.model"))
    return found.drop("group")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over four-word shingles and the
    smallest doc_id it reaches by links of at most four differing bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses if all strings of 200 bytes that occur twice go."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of each document: where, how many and which labels."""
    found = licenses.scan(_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of those that the fixed patterns find."""
    docs = _table(spark, tables_dir, "documents")
    found = secrets.scan(docs, secrets.train(docs))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in ("assign", "access", "hex")),
                        F.sha2(line(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        line(F.col("secrets")).alias("spans"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document into subword pieces."""
    found = segmentation.sample(_table(spark, tables_dir, "documents"), vocabulary.read_file("piece_bpe_32k.model"))
    return found.select("doc_id", "sample", (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
                        F.crc32("ids").alias("ids_crc32"), "log_chance", "log_inclusion")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of each embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, books = vector_codes_of.encode(_table(spark, tables_dir, "embeddings"), keep=("label",))
    codes = write_table(codes, "vector-codes")
    by_label = write_table(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "vector-code-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = codes.join(by_label.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(digest).alias("codebooks_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by pairwise ranking; a fifth of the ids is held out of training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = ranking.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return ranking.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
