"""License phrases and notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the places
where a template has the same pair. Matches of one template that keep their
distance (text position less template position) lie on one diagonal; each match
is a vote for it. Votes on neighbouring diagonals are merged, since an inserted
or dropped word shifts the rest. Each merged span is then verified: it counts
once enough different pairs of the template stand in it in the template's order.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that count wherever all their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Longer notices that may be slightly changed, and further names.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
}

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals this near are merged, for notices only.
NEAR = 3
#: Share of a notice's pairs that a span must hold.
ENOUGH = 0.75


def templates(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair: template, label, exact, pairs, at, gram. Each needs two words or more."""
    rows = [(name, label, exact, len(words) - 1, at, words[at], words[at + 1])
            for exact, group in ((True, phrases), (False, notices)) for name, label in group.items()
            for words in [name.split()] for at in range(len(words) - 1)]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int, at int, a string, b string")
    return table.select("template", "label", "exact", "pairs", "at", F.xxhash64("a", "b").alias("gram"))


def _in_order(hits: Column) -> Column:
    """How many of ``hits`` can be chosen so that text position and template position both rise.

    ``low`` holds, for each number of hits, the smallest template position that so many can end with.
    """
    # Of the hits at one text position only one may be chosen, so their template positions fall.
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["pos"], -h["at"], h["at"].alias("at"))))

    def put(low: Column, hit: Column) -> Column:
        below = F.size(F.filter(low, lambda x: x < hit["at"]))
        return F.concat(F.slice(low, 1, below), F.array(hit["at"]), F.slice(low, below + 2, F.size(low) + 1))

    return F.size(F.aggregate(ordered, F.array().cast("array<int>"), put))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """For every row: doc_id, n_words and ``found``, its spans by position.

    A span has template, label, exact, start (word), and score, the share of the
    template's pairs found. Null and empty texts have no words and no spans.
    Repeated rows are returned as often as they come.
    """
    # Only A-Z matter here: no other letter lower-cases into a word of a template.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    hashed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("h1"),
                         F.xxhash64(F.lit(1), "text").alias("h2"), words.alias("words"))
    # One pair more marks the row itself, so that texts without any match stay.
    own = F.xxhash64(F.lit("row"))
    grams = hashed.select("doc_id", "h1", "h2", F.size("words").alias("n_words"), F.posexplode(F.concat(
        F.array(own), F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                                 lambda a, b: F.xxhash64(a, b)))).alias("pos", "gram"))
    known = templates(docs.sparkSession, phrases, notices).union(docs.sparkSession.range(1).select(
        F.lit(None), F.lit(None), F.lit(True), F.lit(0), F.lit(0), own))
    row = ["doc_id", "h1", "h2", "n_words"]
    span = [*row, "template", "label", "exact", "pairs"]
    # Equal rows give equal matches: each is counted once, and the marks tell how many rows there are.
    matches = grams.join(F.broadcast(known), "gram").groupBy(*span, "at", "pos").agg(F.count("*").alias("rows"))
    diagonals = (matches.withColumn("diagonal", F.col("pos") - 1 - F.col("at"))
                 .groupBy(*span, "diagonal").agg(F.collect_list(F.struct("pos", "at")).alias("hits"), F.max("rows").alias("rows")))
    along = Window.partitionBy(*span).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(NEAR), F.lit(True))
    merged = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
              .groupBy(*span, "span").agg(F.min("diagonal").alias("start"), F.flatten(F.collect_list("hits")).alias("hits"),
                                          F.max("rows").alias("rows"))
              .withColumn("votes", F.when(F.col("exact"), F.size("hits")).otherwise(_in_order(F.col("hits")))))
    score = F.col("votes") / F.col("pairs")
    enough = F.col("template").isNotNull() & (score >= F.when(F.col("exact"), 1.0).otherwise(ENOUGH))
    one = F.when(enough, F.struct(F.col("start").cast("long").alias("start"), "template", "label", "exact", score.alias("score")))
    return (merged.groupBy(*row).agg(F.array_sort(F.collect_list(one)).alias("found"),
                                     F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"))
            .select("doc_id", F.col("n_words").cast("long"), "found", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .drop("col"))
