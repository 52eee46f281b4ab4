"""Incrementally maintained country aggregates.

Each arriving batch is reduced to partial measures per country (row count,
count and sum of valid speeds, maximum) and stored under its batch id. A
retried batch overwrites only its own partition, so applying a batch twice
changes nothing. Reads merge the partials, which are tiny next to the
archive, so no read rescans history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.stats import COUNTRY, valid_speed
from skyledger.sources.tables import read_written

BATCH_ID = "batch_id"
PARTIAL_COLUMNS = [BATCH_ID, COUNTRY, "total_flights", "velocity_count", "velocity_sum", "max_velocity"]


PARTIALS = T.StructType([T.StructField(c, t) for c, t in zip(PARTIAL_COLUMNS, [
    T.StringType(), T.StringType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType()], strict=True)])


def batch_partials(df: DataFrame, batch_id_col: str = BATCH_ID) -> DataFrame:
    """Partial measures per batch id and country."""
    speed = valid_speed()
    return df.groupBy(F.col(batch_id_col).alias(BATCH_ID), F.col(COUNTRY)).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count(speed).alias("velocity_count"),
        F.sum(speed).alias("velocity_sum"),
        F.max(speed).alias("max_velocity"),
    )


def store_partials(partials: DataFrame, path: str) -> None:
    """Write partials partitioned by batch id, replacing only the batches present."""
    (
        partials.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def apply_batches(df: DataFrame, path: str, batch_id_col: str = BATCH_ID) -> None:
    """Reduce rows carrying a batch id column and store their partials."""
    store_partials(batch_partials(df, batch_id_col), path)


def start_rollup(arrivals: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Store the partials of all rows that have arrived since the last run, batch by batch.

    Partials are kept under the query's id, which the checkpoint keeps, and the
    micro-batch id: a retry replaces them, and a new checkpoint adds to them.
    """

    def store(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batches(batch.withColumn(BATCH_ID, F.lit(f"{query}-{number}")), path)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(store).start()


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine stored partials into current country aggregates."""
    merged = partials.groupBy(COUNTRY).agg(
        F.sum("total_flights").alias("total_flights"),
        F.sum("velocity_count").alias("velocity_count"),
        F.sum("velocity_sum").alias("velocity_sum"),
        F.max("max_velocity").alias("max_velocity"),
    )
    return merged.withColumn(
        "avg_velocity",
        F.when(F.col("velocity_count") > 0, F.col("velocity_sum") / F.col("velocity_count")),
    )


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Current country aggregates from the partials stored at ``path``."""
    return merge_partials(read_written(spark, path, PARTIALS))
