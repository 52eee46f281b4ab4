"""Batch jobs over the state topic's records.

They answer the ingest path's questions without a running stream: which
records are JSON objects, how they decode, which may be stored and why not,
which are first to arrive for their key, and which keys the stored table
still lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import messages as M
from skyledger.schemas import RECORD_ID
from skyledger.session import run_dir
from skyledger.sources import topics
from skyledger.sources.tables import STATE_TOPIC_TABLE, read_stored_table, read_topic_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, tables_dir, STATE_TOPIC_TABLE)


def validate_state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's rejection reason under the stored table's rules, null when storable."""
    return M.classify_states(_records(spark, tables_dir)).select(*RECORD_ID, M.REASON)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every record that may not be stored, with its text and reason.

    Records are classified in one pass that writes the valid and the
    rejected side under the shared folder; the quarantine is read back.
    """
    path = run_dir(spark, "classified_states")
    classified = M.classify_states(_records(spark, tables_dir))
    M.write_classified(classified, path)
    return M.quarantine_rows(M.read_split(spark, path, M.REJECTED, classified.schema))


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count per rejection reason, the valid (null) reason included."""
    classified = M.classify_states(_records(spark, tables_dir))
    return classified.groupBy(M.REASON).agg(F.count(F.lit(1)).alias("records"))


def rejects_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of record time: records, rejected records and the count of each reason.

    A quality view for watching the incoming stream hour by hour; the
    reasons are those of ``validate_state_rows``.
    """
    classified = M.classify_states(_records(spark, tables_dir))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("hour")
    counts = [F.count_if(F.col(M.REASON) == r).alias(r) for r in M.REASONS]
    return classified.groupBy(hour).agg(
        F.count(F.lit(1)).alias("records"), F.count(M.REASON).alias("rejected"), *counts
    )


def publish_delays(spark: SparkSession, tables_dir: str, late_seconds: int = 60) -> DataFrame:
    """Per UTC hour of fetch time: messages carrying a fetch time, late ones, and delay figures.

    The delay is the record time minus the message's fetch time. ``late``
    counts delays over ``late_seconds``; the 95th percentile is approximate
    (a bounded-memory sketch per hour), the maximum exact.
    """
    timed = M.narrow_records(_records(spark, tables_dir), with_record_time=True).where(F.col("has_fetch_time"))
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1_000_000
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour")
    return timed.withColumn("_delay", delay).groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_delay") > late_seconds).alias("late"),
        F.max("_delay").alias("max_delay_seconds"),
        F.percentile_approx("_delay", 0.95).alias("p95_delay_seconds"),
    )


def json_object_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is a strict JSON object."""
    return M.json_objects(_records(spark, tables_dir)).select(*RECORD_ID)


def decode_state_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-object records decoded into the 17 typed fields, uncleaned."""
    return M.decode_states(M.json_objects(_records(spark, tables_dir)))


def coerce_state_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures as doubles, numeric text converted, with a bad-number flag."""
    return M.coerce_numerics(M.json_objects(_records(spark, tables_dir)))


def clean_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stripped callsign of each JSON-object record; missing or empty gives null."""
    return M.callsigns(M.json_objects(_records(spark, tables_dir)))


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console label of each JSON-object record."""
    return M.labels(M.json_objects(_records(spark, tables_dir)))


def _first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.first_arrivals(M.classify_states(_records(spark, tables_dir)), keep=["partition", "offset"])


def dedupe_state_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid record per (icao24, time_position), the first to arrive."""
    return _first_arrivals(spark, tables_dir).select("icao24", "time_position", "partition", "offset")


def new_states_not_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arriving valid records whose key the stored table lacks."""
    first = _first_arrivals(spark, tables_dir)
    fresh = M.new_keys_only(first, read_stored_table(spark, tables_dir))
    return fresh.select("icao24", "time_position", "partition", "offset")


def narrow_state_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft, country, speed and event time of each JSON-object record."""
    return M.narrow_records(_records(spark, tables_dir))


def message_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's coordinates, time, and key and value as text."""
    return topics.record_metadata(_records(spark, tables_dir))


def messages_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: record count, offset range and time range."""
    return topics.partition_summary(_records(spark, tables_dir))


def topic_offset_range(spark: SparkSession, tables_dir: str, skip: int = 10, length: int = 100) -> DataFrame:
    """A bounded read: per partition, offsets from its first + ``skip`` for ``length`` offsets."""
    records = _records(spark, tables_dir)
    first = records.groupBy("partition").agg(F.min("offset").alias("first"))
    bounds = first.select(
        "partition", (F.col("first") + skip).alias("start"), (F.col("first") + skip + length).alias("end")
    )
    return topics.offset_range(records, bounds)


# Reference SQL over views named after the tables. Only queries whose answer
# plain SQL states without JSON typing rules have one.
MESSAGE_METADATA_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM state_messages
"""

MESSAGES_PER_PARTITION_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM state_messages GROUP BY topic, "partition"
"""

TOPIC_OFFSET_RANGE_SQL = """
SELECT m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM state_messages m JOIN (SELECT "partition", min("offset") AS first FROM state_messages GROUP BY 1) b
  ON m."partition" = b."partition"
WHERE m."offset" >= b.first + 10 AND m."offset" < b.first + 110
"""
