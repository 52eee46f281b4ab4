"""Batch jobs over the stored state table.

The stored table holds one row per (icao24, time_position) with the write time
of the batch that stored it. These jobs read it whole or by a range of
ingestion dates, produce country statistics for the analytics store and
encode rows back into topic messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import audit, messages
from skyledger.operators.stats import country_stats
from skyledger.schemas import STATE_COLUMNS
from skyledger.session import run_dir
from skyledger.sinks.files import write_parquet_by_date
from skyledger.sinks.messages import encode_json
from skyledger.sources.tables import STATE_TOPIC_TABLE, read_history, read_stored_table, read_topic_table, read_written

# Ingestion dates the range jobs cover when no other is given.
DEFAULT_FROM = dt.date(2026, 6, 1)
DEFAULT_TO = dt.date(2026, 6, 1)
DEFAULT_RANGE_TO = dt.date(2026, 6, 2)


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def ingested_between(stored: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose ingestion time falls on a UTC date from ``first`` to ``last``, both included.

    A half-open timestamp range, so Parquet and JDBC receive it as pushed filters.
    """
    lower, upper = utc_midnight(first), utc_midnight(last + dt.timedelta(days=1))
    return stored.where((F.col("ingestion_time") >= F.lit(lower)) & (F.col("ingestion_time") < F.lit(upper)))


def stored_states_between(spark: SparkSession, tables_dir: str, first: dt.date = DEFAULT_FROM,
                          last: dt.date = DEFAULT_TO) -> DataFrame:
    """Stored rows ingested on a UTC date in ``[first, last]``."""
    return ingested_between(read_stored_table(spark, tables_dir), first, last)


def stored_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country report count, mean and top speed over the whole stored table."""
    return country_stats(read_stored_table(spark, tables_dir))


def reconcile_state_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the position reports that were published, archived and stored, and those that the stored table lacks.

    The keys to backfill are written, each once, to the folder missing=true of this run.
    """
    published = messages.valid_states(messages.classify_states(read_topic_table(spark, tables_dir, STATE_TOPIC_TABLE)))
    keys = audit.key_sources(published, read_history(spark, tables_dir), read_stored_table(spark, tables_dir))
    keys = keys.withColumn("missing", F.col("sources").bitwiseAND(audit.STORED) == 0)
    path = f"{run_dir(spark, 'delivery_audit')}/keys"
    keys.write.partitionBy("missing").parquet(path)
    return audit.delivery_by_hour(read_written(spark, path, keys.schema))


def stored_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ingestion: stored rows and how far ingestion trails position time.

    The lag is ingestion_time minus time_position in seconds; the maximum is
    exact and the 95th percentile approximate (a bounded-memory sketch).
    """
    stored = read_stored_table(spark, tables_dir)
    lag = (F.unix_micros("ingestion_time") / 1_000_000 - F.col("time_position")).alias("_lag")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingestion_time") / 86400).cast("int")).alias("day")
    return stored.select(day, lag).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_lag").alias("max_lag_seconds"),
        F.percentile_approx("_lag", 0.95).alias("p95_lag_seconds"),
    )


def encode_stored_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row as JSON message text with all 17 fields, nulls written."""
    stored = read_stored_table(spark, tables_dir)
    return stored.select("icao24", "time_position", encode_json(STATE_COLUMNS).alias("value"))


def process_stored_range(rows: DataFrame, out_dir: str) -> DataFrame:
    """Load the analytics copy, a date-partitioned Parquet copy and country statistics.

    The selected rows are written once and the two outputs read from the
    written copy, so the source range is scanned a single time and the
    statistics need no recomputation of the lineage after a lost executor.
    """
    spark = rows.sparkSession
    analytics = f"{out_dir}/analytics"
    rows.write.mode("overwrite").parquet(analytics)
    selected = spark.read.parquet(analytics)
    write_parquet_by_date(selected, f"{out_dir}/by_date", "ingestion_time", mode="overwrite")
    stats = country_stats(selected)
    stats.write.mode("overwrite").parquet(f"{out_dir}/country_stats")
    return spark.read.parquet(f"{out_dir}/country_stats")


def batch_process_stored_range(spark: SparkSession, tables_dir: str, first: dt.date = DEFAULT_FROM,
                               last: dt.date = DEFAULT_RANGE_TO) -> DataFrame:
    """Per-country traffic statistics of the rows ingested in ``[first, last]``."""
    rows = stored_states_between(spark, tables_dir, first, last)
    return process_stored_range(rows, run_dir(spark, "stored_range"))


_VALID_SPEED = "CASE WHEN NOT isnan(velocity) THEN velocity END"

STORED_BETWEEN_SQL = """
SELECT * FROM flights_raw
WHERE ingestion_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND ingestion_time < TIMESTAMPTZ '2026-06-02 00:00:00+00'
"""

STORED_COUNTRY_STATS_SQL = f"""
SELECT origin_country, count(*) AS total_flights, avg({_VALID_SPEED}) AS avg_velocity,
       max({_VALID_SPEED}) AS max_velocity
FROM flights_raw GROUP BY origin_country
"""

STORED_RANGE_STATS_SQL = f"""
SELECT origin_country, count(*) AS total_flights, avg({_VALID_SPEED}) AS avg_velocity,
       max({_VALID_SPEED}) AS max_velocity
FROM flights_raw
WHERE ingestion_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND ingestion_time < TIMESTAMPTZ '2026-06-03 00:00:00+00'
GROUP BY origin_country
"""
