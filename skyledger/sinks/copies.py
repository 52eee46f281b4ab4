"""Lasting copies of tables, which every run continues where the one before it stopped.

A copy lies in buckets by a hash of its key. A change writes the buckets that it
touches to a new folder and then commits a list that names the folder of every
bucket. The newest list is the copy: readers see whole changes only, and what an
aborted run wrote is named by no list. A copy has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.tables import read_written

_LIST = T.StructType([T.StructField("version", T.LongType()), T.StructField("buckets", T.IntegerType()),
                      T.StructField("bucket", T.IntegerType()), T.StructField("folder", T.StringType())])


class TableCopy:
    """The copy at ``path`` with the columns of ``schema``; ``buckets`` counts when it is created and stays."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType, buckets: int = 16):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        lists = read_written(spark, f"{path}/lists", _LIST, "json")
        newest = lists.agg(F.max("version")).first()[0]
        named = lists.where(F.col("version") == newest).collect() if newest is not None else []
        self.version = newest or 0
        self.buckets = named[0]["buckets"] if named else buckets
        self.folders = {r["bucket"]: r["folder"] for r in named}

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def rows(self, wanted: list[int] | None = None) -> DataFrame:
        """The whole copy, or the given buckets of it."""
        folders = [f"{self.path}/{self.folders[b]}/bucket={b}" for b in (wanted if wanted is not None else sorted(self.folders)) if b in self.folders]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def change(self, touched: list[int], following: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        """Replace the buckets ``touched`` by what ``following`` makes of them; returns them before and after."""
        before = self.rows(touched)
        if not touched:
            return before, before
        folder = f"rows/{uuid.uuid4().hex}"
        after = following(before).select(*self.schema.names).withColumn("bucket", self.bucket())
        after.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        written = {r["bucket"] for r in self.spark.read.schema(T.StructType([*self.schema, T.StructField("bucket", T.IntegerType())]))
                   .parquet(f"{self.path}/{folder}").select("bucket").distinct().collect()}
        self.folders = {b: f for b, f in self.folders.items() if b not in touched} | dict.fromkeys(sorted(written), folder)
        self.version += 1
        rows = [(self.version, self.buckets, b, f) for b, f in self.folders.items()] or [(self.version, self.buckets, None, None)]
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").json(f"{self.path}/lists")
        self.folders.pop(None, None)
        return before, self.rows(touched)
