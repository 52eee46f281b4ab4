"""Encoding rows as topic messages and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_json(columns: list[str]) -> F.Column:
    """A JSON object of ``columns`` with every field written, nulls as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def write_topic(df: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish each row's ``value`` column as one unkeyed UTF-8 record (batch)."""
    (
        df.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .save()
    )


def write_topic_stream(df: DataFrame, bootstrap: str, topic: str, checkpoint: str):
    """Publish a stream's ``value`` column to a topic; returns the running query."""
    return (
        df.select(F.col("value").cast("binary").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
