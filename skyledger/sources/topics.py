"""Topic records: Kafka option builders and views over records.

The Kafka source yields ``key, value, topic, partition, offset, timestamp``.
Records landed as Parquet with the same columns read identically, so every
operator downstream works on either. Kafka needs the
``spark-sql-kafka-0-10_2.13`` package on the cluster's class path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import TOPIC_RECORD_SCHEMA

KAFKA_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]


def kafka_stream_options(bootstrap: str, topic: str, starting: str = "earliest",
                         max_records_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options of an unbounded subscription to ``topic``.

    ``starting`` is ``earliest`` or ``latest``; a restarted query resumes from
    its checkpoint instead. ``max_records_per_trigger`` caps each micro-batch;
    ``min_partitions`` splits a topic with few partitions into more tasks.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
    }
    if max_records_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_records_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topic_stream(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest",
                      max_records_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream."""
    options = kafka_stream_options(bootstrap, topic, starting, max_records_per_trigger, min_partitions)
    return spark.readStream.format("kafka").options(**options).load().select(*KAFKA_COLUMNS)


def kafka_range_options(bootstrap: str, topic: str, starts: dict[int, int], ends: dict[int, int]) -> dict[str, str]:
    """Options of a bounded read: per partition, start inclusive and end exclusive."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": json.dumps({topic: {str(p): o for p, o in starts.items()}}),
        "endingOffsets": json.dumps({topic: {str(p): o for p, o in ends.items()}}),
    }


def read_topic_range(spark: SparkSession, bootstrap: str, topic: str, starts: dict[int, int],
                     ends: dict[int, int]) -> DataFrame:
    """Read the given offset ranges of a Kafka topic as a batch, then stop."""
    options = kafka_range_options(bootstrap, topic, starts, ends)
    return spark.read.format("kafka").options(**options).load().select(*KAFKA_COLUMNS)


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files, read as a stream in file order."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def offset_range(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Records whose offset lies in ``[start, end)`` of their partition.

    ``bounds`` has one row per partition (``partition, start, end``), so it is
    bounded by the partition count and is broadcast.
    """
    b = F.broadcast(bounds)
    joined = records.join(b, "partition")
    return joined.where((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))).select(
        *KAFKA_COLUMNS
    )


def record_metadata(records: DataFrame) -> DataFrame:
    """Each record's topic, partition, offset, time, and key and value as UTF-8 text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range and time range."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
