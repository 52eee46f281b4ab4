"""Readers for the Parquet tables the jobs consume.

Every reader passes an explicit schema, so no job lists or samples files to
infer one, and each returns a lazy scan: later ``select`` and ``where`` calls
reach the Parquet reader as column pruning and pushed filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.schemas import HISTORY_SCHEMA, SNAPSHOT_SCHEMA, STORED_SCHEMA, TOPIC_RECORD_SCHEMA

STATE_TOPIC_TABLE = "state_messages"
MAP_TOPIC_TABLE = "map_messages"
CHANGE_TOPIC_TABLE = "change_events"
HISTORY_TABLE = "state_history"
STORED_TABLE = "flights_raw"
SNAPSHOT_TABLE = "snapshots"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching table ``name`` whether it is one file or a folder of files.

    Streaming file sources take a folder or a glob, never a single file.
    """
    return f"{table_path(tables_dir, name)}*"


def read_parquet_history(spark: SparkSession, pattern: str) -> DataFrame:
    """Scan the Parquet archive of state vectors by path or glob pattern.

    Works on any Hadoop file system URI (``s3a://``, ``hdfs://``, ``file:``).
    """
    return spark.read.schema(HISTORY_SCHEMA).parquet(pattern)


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_history(spark, table_path(tables_dir, HISTORY_TABLE))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored state table kept as Parquet at ``path``."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, table_path(tables_dir, STORED_TABLE))


def read_written(spark: SparkSession, path: str, schema: T.StructType, kind: str = "parquet", **options: str) -> DataFrame:
    """What jobs have written at ``path`` so far; no rows before the first write."""
    try:
        return spark.read.schema(schema).format(kind).options(**options).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Topic records landed as Parquet with the Kafka source's columns."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landed_topic(spark, table_path(tables_dir, name))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed API responses: one row per fetch with its status and body."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(tables_dir, SNAPSHOT_TABLE))
