"""Raw JSON-lines state files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json as J
from skyledger.operators import messages as M
from skyledger.schemas import STATE_FIELDS


def read_json_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of JSON-lines files under a path or glob, as records with a ``value`` column.

    ``timestamp`` is null: files carry no record time.
    """
    lines = spark.read.text(pattern)
    return lines.select(
        F.col("value"), F.lit(None).cast("timestamp").alias("timestamp")
    )


def decode_json_states(lines: DataFrame) -> DataFrame:
    """Lines that are strict JSON objects, typed into the 17 declared fields; other lines dropped."""
    return M.decode_states(M.json_objects(lines)).select(*[name for name, _ in STATE_FIELDS])


def read_json_history(spark: SparkSession, pattern: str, observation: Observation | None = None) -> DataFrame:
    """Raw JSON state files read with the 17-field schema.

    With an ``observation``, the scan also counts all lines and the lines
    dropped for not being strict JSON objects, without a second pass.
    """
    lines = read_json_lines(spark, pattern)
    if observation is not None:
        parsed = M.parse_records(lines).observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.coalesce(J.is_object(F.col(M.DOC)), F.lit(False))).alias("dropped"),
        )
        objects = parsed.where(J.is_object(F.col(M.DOC)))
        return M.decode_states(objects).select(*[name for name, _ in STATE_FIELDS])
    return decode_json_states(lines)
