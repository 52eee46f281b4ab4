"""JDBC round trip on an embedded Derby database that only this test process sees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.plans import stored
from skyledger.sinks.jdbc import write_jdbc
from skyledger.sources.jdbc import read_jdbc_range


def test_append_then_read_range(spark, sf01, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    rows = spark.read.parquet(f"{sf01}/flights_raw.parquet").select(
        "icao24", "time_position", "velocity", "ingestion_time", "origin_country")
    write_jdbc(rows, url, "FLIGHTS_RAW", column_types="icao24 VARCHAR(10)")
    back = read_jdbc_range(spark, url, "FLIGHTS_RAW", dt.date(2026, 6, 1), dt.date(2026, 6, 1), partitions=4)
    want = stored.ingested_between(rows, dt.date(2026, 6, 1), dt.date(2026, 6, 1))
    key = [F.col("icao24"), F.col("time_position")]
    assert sorted(back.select(*key).collect()) == sorted(want.select(*key).collect())
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ingestion_time" in plan


def test_analytics_table_and_ingestion_clock(spark, sf01):
    from skyledger.sinks.tables import write_analytics_table
    from skyledger.streaming.jobs import with_ingestion_time

    rows = spark.read.parquet(f"{sf01}/state_history.parquet").select("icao24", "origin_country").limit(50)
    write_analytics_table(rows, "analytics_states_test", mode="overwrite")
    assert spark.table("analytics_states_test").count() == 50
    stamped = with_ingestion_time(rows, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    assert stamped.select("ingestion_time").distinct().count() == 1


def test_append_new_keys_is_idempotent(spark, sf01, tmp_path):
    from skyledger.sinks.jdbc import append_new_keys_jdbc

    url = f"jdbc:derby:{tmp_path}/db2;create=true"
    rows = spark.read.parquet(f"{sf01}/flights_raw.parquet").select(
        "icao24", "time_position", "origin_country", "velocity")
    key = ["icao24", "time_position"]
    first = append_new_keys_jdbc(rows, url, "STORED", key, "time_position", column_types="icao24 VARCHAR(10)")
    again = append_new_keys_jdbc(rows, url, "STORED", key, "time_position")
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "STORED").load()
    assert first == rows.count() and again == 0
    assert stored.count() == rows.count()


def test_stream_ingest_into_a_database(spark, sf01, tmp_path):
    from skyledger.plans import messages, streams
    from skyledger.schemas import STATE_COLUMNS
    from skyledger.sources.topics import landed_stream
    from skyledger.streaming import jobs

    url = f"jdbc:derby:{tmp_path}/db3;create=true"
    columns = [c for c in STATE_COLUMNS if c != "sensors"]  # Derby has no arrays
    tables = jobs.IngestTables(stored=[], appended="", classified=str(tmp_path / "classified"))
    append = jobs.append_to_database(url, "STATES", columns, column_types="icao24 VARCHAR(10)")
    for name in ("first", "again"):
        run = jobs.StreamRun(checkpoint=str(tmp_path / name), output="")
        streams._drain(jobs.start_ingest(landed_stream(spark, f"{sf01}/state_messages.parquet*"), tables, run, append))
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "STATES").load().select(*columns)
    want = messages.dedupe_state_messages(spark, sf01)
    both = [c for c in columns if c in want.columns]
    assert sorted(map(str, stored.select(*both).collect())) == sorted(map(str, want.select(*both).collect()))
