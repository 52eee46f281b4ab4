"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import write_table


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def component_of(links: DataFrame) -> DataFrame:
    """node and root (smallest node reachable) of every node in links (a, b).

    Each step first hangs a node's larger neighbours under its smallest
    neighbour, then does the same with the node itself and its smaller ones.
    Both steps aggregate before they join, so a node with very many links costs
    one row per task. The number of steps grows with the logarithm of the
    longest chain; it ends when a step changes nothing.
    """
    edges = write_table(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = write_table(small.union(low).where("u != v").distinct(), "components")
