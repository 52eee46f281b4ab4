"""Streaming jobs run over landed topic records until the input is drained.

Each function starts the stream with an ``availableNow`` trigger on the
landed Parquet records of a topic, waits for it to finish, and reads back
what its sinks hold. The same job functions in ``streaming.jobs`` run
unbounded on a Kafka subscription in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import messages as M
from skyledger.operators.stats import COUNTRY, country_stats
from skyledger.schemas import HISTORY_SCHEMA
from skyledger.session import run_dir
from skyledger.sinks.tables import serve_folder
from skyledger.sources.tables import (MAP_TOPIC_TABLE, STATE_TOPIC_TABLE, STORED_TABLE, read_history, read_written, table_glob,
                                      table_path)
from skyledger.sources.topics import landed_stream
from skyledger.streaming import jobs, positions


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_stream(spark, table_glob(tables_dir, STATE_TOPIC_TABLE))


def _run(spark: SparkSession, name: str) -> jobs.StreamRun:
    base = run_dir(spark, name)
    return jobs.StreamRun(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def stream_window_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute country windows of the state stream, as the latest update of each group."""
    run = _run(spark, "stream_window_stats")
    result = jobs.windowed_country_stats(jobs.narrow_stream(_state_stream(spark, tables_dir)))
    _drain(jobs.run_updates(result, run))
    return jobs.latest_rows(spark, run.output, ["window_start", COUNTRY], result.schema)


def stream_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-country totals over the whole state stream."""
    run = _run(spark, "stream_country_totals")
    result = jobs.country_totals(jobs.narrow_stream(_state_stream(spark, tables_dir)))
    _drain(jobs.run_updates(result, run))
    return jobs.latest_rows(spark, run.output, [COUNTRY], result.schema)


def stream_dedupe_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid state records with repeated keys dropped within the lateness bound."""
    run = _run(spark, "stream_dedupe")
    result = jobs.stream_dedupe(M.classify_states(_state_stream(spark, tables_dir))).select("icao24", "time_position")
    _drain(jobs.run_updates(result, run, mode="append"))
    return jobs.emitted_rows(spark, run.output, result.schema).select("icao24", "time_position")


def _ingest_tables(spark: SparkSession, tables_dir: str, base: str) -> jobs.IngestTables:
    return jobs.IngestTables(
        stored=[table_path(tables_dir, STORED_TABLE)],
        appended=f"{base}/appended",
        classified=f"{base}/classified",
    )


def ingest_state_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream state records into the stored table; returns the appended rows."""
    base = run_dir(spark, "ingest")
    tables = _ingest_tables(spark, tables_dir, base)
    run = jobs.StreamRun(checkpoint=f"{base}/checkpoint", output=tables.appended)
    _drain(jobs.start_ingest(_state_stream(spark, tables_dir), tables, run))
    return jobs.appended_rows(spark, tables)


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan each micro-batch out to the analytics table, dated Parquet and the stored table."""
    base = run_dir(spark, "fan_out")
    tables = jobs.FanOutTables(
        analytics=f"{base}/analytics", by_date=f"{base}/by_date", ingest=_ingest_tables(spark, tables_dir, base)
    )
    run = jobs.StreamRun(checkpoint=f"{base}/checkpoint", output=tables.analytics)
    _drain(jobs.start_fan_out(_state_stream(spark, tables_dir), tables, run))
    return jobs.analytics_rows(spark, tables)


def live_map_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marker table as the map stream's refreshes leave it."""
    base = run_dir(spark, "live_map")
    run = jobs.StreamRun(checkpoint=f"{base}/checkpoint", output=f"{base}/markers")
    records = landed_stream(spark, table_glob(tables_dir, MAP_TOPIC_TABLE))
    _drain(jobs.start_live_map(records, run.output, run))
    return jobs.current_markers(spark, run.output)


def stream_window_stats_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed five-minute country windows appended to Parquet by the state stream."""
    run = _run(spark, "closed_windows")
    _drain(jobs.start_closed_windows_to_parquet(_state_stream(spark, tables_dir), run))
    schema = "window_start timestamp, window_end timestamp, origin_country string, flight_count long, avg_velocity double"
    return spark.read.schema(schema).parquet(run.output)


def current_aircraft_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest position of every aircraft in the state stream."""
    run = _run(spark, "current_positions")
    _drain(positions.start_current_positions(_state_stream(spark, tables_dir), run))
    return positions.current_positions(spark, run.output).rows().select(
        "icao24", "callsign", "origin_country", "time_position", "latitude", "longitude", "baro_altitude", "on_ground",
        "velocity", "true_track", "partition", "offset")


def publish_map_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that the state stream gives for the map topic."""
    run = _run(spark, "map_positions")
    messages = positions.map_messages(_state_stream(spark, tables_dir))
    _drain(positions.start_landed_topic(messages, run))
    return read_written(spark, run.output, messages.schema)


def publish_processed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that the state stream gives for the topic of processed flights."""
    run = _run(spark, "processed_flights")
    _drain(positions.start_processed_flights(_state_stream(spark, tables_dir), run))
    return positions.processed_flights(spark, run)


#: From when on the served statistics come from the stream instead of the archive.
DEFAULT_CUTOFF = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)


def serve_country_statistics(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Country statistics over the archive before ``cutoff`` and the stream from then on.

    Both, and the statistics, can be queried by name: flights_batch, flights_streaming
    and country_statistics.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA)
    base = run_dir(spark, "served")
    read_history(spark, tables_dir).write.parquet(f"{base}/batch")
    run = jobs.StreamRun(checkpoint=f"{base}/checkpoint", output=f"{base}/streaming")
    states = M.valid_states(M.classify_states(_state_stream(spark, tables_dir))).withColumns(
        {"position_source": F.col("position_source").cast("int"), "fetch_time": F.col("event_time")})
    _drain(positions.start_landed_topic(states.select(*HISTORY_SCHEMA.names), run))
    batch = serve_folder(spark, "flights_batch", f"{base}/batch", columns)
    stream = serve_folder(spark, "flights_streaming", run.output, columns)
    both = batch.where(F.col("fetch_time") < F.lit(cutoff)).unionByName(stream.where(F.col("fetch_time") >= F.lit(cutoff)))
    stats = country_stats(both)
    stats.write.parquet(f"{base}/statistics")
    return serve_folder(spark, "country_statistics", f"{base}/statistics",
                        "origin_country string, total_flights bigint, avg_velocity double, max_velocity double")


__all__ = [
    "current_aircraft_positions",
    "publish_map_positions",
    "publish_processed_flights",
    "serve_country_statistics",
    "ingest_state_messages",
    "live_map_refresh",
    "stream_country_totals",
    "stream_dedupe_states",
    "stream_fan_out",
    "stream_window_country_stats",
    "stream_window_stats_to_parquet",
]
