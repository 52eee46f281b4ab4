"""Allow and block rules for URLs: a blocked Bloom filter before an exact join.

A listed entry is a canonical host and a path, and fits every URL of that host or
a subdomain whose path starts with the entry's. A URL is therefore looked up
under each of its host suffixes and path prefixes that have the shape of a listed
entry. The Bloom filter, eight words in a block, answers most lookups with one
read; what may be listed goes to an exact join, which removes false positives.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the Bloom filter. A block takes 72 bytes, so the filter has at most
#: 5 MB however long the list; a longer list only sends more lookups to the join.
BLOCKS = 1 << 16
WORDS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def bits_of(key: Column) -> list[Column]:
    """One bit in each word of a block, as a mask."""
    place = lambda i: F.pmod(F.xxhash64(key, F.lit(i)), F.lit(64)).cast("int")
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place(i)).alias(f"w{i}") for i in range(WORDS)]


def judge(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``listed`` has host, path and verdict. The longest fitting entry decides and is
    returned as ``rule`` (host and path joined); between verdicts for the same entry
    the alphabetically last, ``block``, wins. URLs that no entry fits get
    ``otherwise`` and a null rule, as do null URLs. An empty list fits nothing.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = lambda c: F.size(F.split(c, "\\."))
    entries = (listed.where("host is not null and path is not null")
               .groupBy(F.translate("host", UPPER, LOWER).alias("e_host"), F.col("path").alias("e_path"))
               .agg(F.max("verdict").alias("e_verdict")))
    # Shapes are few: at most one for each number of host labels and length of path.
    shapes = F.broadcast(entries.select(labels(F.col("e_host")).alias("labels"),
                                        F.char_length("e_path").alias("length")).distinct())
    key = F.xxhash64("e_host", "e_path")
    block = lambda k: F.pmod(k, F.lit(BLOCKS))
    bloom = (entries.select(key.alias("key")).select(block(F.col("key")).alias("block"), *bits_of(F.col("key")))
             .groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"b{i}") for i in range(WORDS))))

    urls = rows.select("host", "path").distinct()
    suffixes = urls.select("host", "path", F.explode(F.sequence(F.lit(1), labels(F.col("host")))).alias("labels"))
    lookups = (suffixes.join(shapes, "labels").where(F.char_length("path") >= F.col("length"))
               .select("host", "path", F.expr("substring_index(host, '.', -labels)").alias("e_host"),
                       F.expr("left(path, length)").alias("e_path")))
    probed = lookups.withColumn("key", key)
    probed = probed.select("*", block(F.col("key")).alias("block"), *bits_of(F.col("key")))
    possible = F.lit(True)
    for i in range(WORDS):
        possible &= F.col(f"b{i}").bitwiseAND(F.col(f"w{i}")) != 0
    hits = probed.join(F.broadcast(bloom), "block").where(possible).select("host", "path", "e_host", "e_path")
    rule = F.concat("e_host", "e_path")
    best = (hits.join(entries, ["e_host", "e_path"]).groupBy("host", "path")
            .agg(F.max(F.struct(F.char_length(rule).alias("n"), rule.alias("rule"), "e_verdict")).alias("best")))
    return rows.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.e_verdict", F.lit(otherwise)).alias("verdict"))
