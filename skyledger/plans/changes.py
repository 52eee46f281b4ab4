"""Batch jobs over the change feed of the statistics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import cdc
from skyledger.schemas import RECORD_ID
from skyledger.session import run_dir
from skyledger.sinks.copies import TableCopy
from skyledger.sinks.files import utc_date, utc_hour
from skyledger.sources.tables import CHANGE_TOPIC_TABLE, read_topic_table


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.decode_changes(read_topic_table(spark, tables_dir, CHANGE_TOPIC_TABLE))


def decode_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records (tombstones left out) with key, operation and row images."""
    changes = _changes(spark, tables_dir).where(~F.col("is_tombstone"))
    return changes.select(*RECORD_ID, "stat_id", "op", "before", "after", "ts_ms", "source_ts_ms")


def change_counts_by_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct keys per operation, tombstones as a null operation."""
    return cdc.counts_by_op(_changes(spark, tables_dir))


#: Changed rows for each bucket of a new copy.
BUCKET_ROWS = 1_000_000


def sync_copy(spark: SparkSession, changes: DataFrame, batch_col: str, path: str, report: bool = False,
              buckets: int | None = None) -> DataFrame:
    """Apply changes to the lasting copy at ``path``, batch by batch in ``batch_col`` order; returns its rows.

    Every call continues the copy that earlier ones left, and each batch becomes one
    version of it. A batch that comes again, or an old one, changes nothing, as the copy
    keeps the offset behind every row. The decoded changes are written once, partitioned
    by batch, so each step reads only its own batch and the buckets that it touches.

    With ``report``, returns one row a batch instead: ``records``, the rows ``inserted``,
    ``updated`` and ``deleted``, and ``copy_rows`` after it.
    """
    staged = f"{run_dir(spark, 'changes')}/{batch_col}"
    changes.write.partitionBy(batch_col).parquet(staged)
    decoded = spark.read.schema(changes.select(*[c for c in changes.columns if c != batch_col], batch_col).schema).parquet(staged)
    schema = cdc.apply_changes(None, decoded).schema
    copy = TableCopy(spark, path, ["stat_id"], schema, buckets=buckets or decoded.count() // BUCKET_ROWS + 1)
    batches = decoded.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("records"), F.collect_set(F.when(~F.col("is_tombstone"), copy.bucket())).alias("touched"))
    size, done = cdc.current_rows(copy.rows()).count() if report else 0, []
    for batch, records, touched in batches.orderBy(batch_col).collect():
        arrived = decoded.where(F.col(batch_col).eqNullSafe(F.lit(batch)) & ~F.col("is_tombstone"))
        before, after = copy.change(sorted(touched), lambda current: cdc.apply_changes(current, arrived))
        if report:
            counts = cdc.differences(before, after).first()
            size += counts["inserted"] - counts["deleted"]
            done.append((batch, records, *counts, size))
    if report:
        return spark.createDataFrame(done, T.StructType([changes.schema[batch_col], *(
            T.StructField(c, T.LongType()) for c in ("records", "inserted", "updated", "deleted", "copy_rows"))]))
    return cdc.current_rows(copy.rows())


def sync_statistics_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics table rebuilt from its change feed, applied in daily batches of record time."""
    changes = _changes(spark, tables_dir).withColumn("batch_day", utc_date("timestamp"))
    return sync_copy(spark, changes, "batch_day", run_dir(spark, "statistics_copy"))


def sync_statistics_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hourly run of the sync changed in the copy of the statistics table."""
    changes = _changes(spark, tables_dir).withColumn("hour", utc_hour("timestamp"))
    return sync_copy(spark, changes, "hour", run_dir(spark, "statistics_hourly"), report=True)


def statistics_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past version of every row of the statistics table, with the time in which it held."""
    return cdc.versions(read_topic_table(spark, tables_dir, CHANGE_TOPIC_TABLE))


CHANGE_COUNTS_SQL = """
SELECT json_extract_string(decode(value), '$.op') AS op, count(*) AS events,
       count(DISTINCT CAST(json_extract(decode(key), '$.stat_id') AS BIGINT)) AS keys
FROM change_events GROUP BY 1
"""

SYNC_COPY_SQL = """
WITH live AS (
  SELECT CAST(json_extract(decode(key), '$.stat_id') AS BIGINT) AS stat_id, "offset",
         json_extract_string(decode(value), '$.op') AS op, json_extract(decode(value), '$.after') AS a
  FROM change_events WHERE value IS NOT NULL),
latest AS (SELECT * FROM live QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY "offset" DESC) = 1)
SELECT stat_id, json_extract_string(a, '$.origin_country') AS origin_country,
       make_timestamp(CAST(json_extract(a, '$.window_start') AS BIGINT)) AS window_start,
       CAST(json_extract(a, '$.flight_count') AS BIGINT) AS flight_count,
       CAST(json_extract(a, '$.avg_velocity') AS DOUBLE) AS avg_velocity,
       CAST(json_extract(a, '$.max_velocity') AS DOUBLE) AS max_velocity,
       make_timestamp(CAST(json_extract(a, '$.updated_at') AS BIGINT)) AS updated_at
FROM latest WHERE op <> 'd'
"""
