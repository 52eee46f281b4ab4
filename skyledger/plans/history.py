"""Batch jobs over the Parquet archive of state vectors.

Each job takes the folder that holds the ``state_history`` table (or a path
pattern for it) and returns a lazy DataFrame. The jobs answer the archive's
questions: which countries report most traffic and how fast it flies, what
happened in the last hour, per five-minute window, inside an area box.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.text import strip_white
from skyledger.operators import rollup, tracks
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.stats import (
    COUNTRY,
    count_rows,
    country_stats,
    ranking_order,
    recent,
    recent_country_stats as recent_stats,
    top_countries,
    window_country_stats,
    within_box,
)
from skyledger.schemas import HISTORY_SCHEMA, NARROW_BOX, WIDE_BOX
from skyledger.session import run_dir
from skyledger.sinks.files import utc_date, write_parquet_by_date
from skyledger.sources.tables import HISTORY_TABLE, read_history, read_parquet_history, table_glob

_METRIC_IDS = itertools.count()

# Instant the "last hour" questions look back from when no other is given.
DEFAULT_AS_OF = dt.datetime(2026, 6, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


@dataclass
class TopCountriesReport:
    """The busiest countries and the size of the archive they come from."""

    total_rows: int
    top: list


def country_top10_report(spark: SparkSession, pattern: str, k: int = 10) -> TopCountriesReport:
    """Scan the archive by path pattern, report its row count and top countries.

    The row count is observed during the same scan that feeds the
    aggregation, so the archive is read once.
    """
    observation = Observation("archive")
    scan = read_parquet_history(spark, pattern).observe(observation, F.count(F.lit(1)).alias("rows"))
    top = top_countries(country_stats(scan), k).collect()
    return TopCountriesReport(total_rows=observation.get["rows"], top=top)


def history_country_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten countries with the most state reports, with mean and top speed.

    The archive is scanned by path pattern; the scan's row count is observed
    as the ``archive_rows`` metric of the query, reported to query listeners
    without a second pass (``country_top10_report`` returns it directly).
    """
    scan = read_parquet_history(spark, table_glob(tables_dir, HISTORY_TABLE))
    observed = scan.observe(f"archive_rows_{next(_METRIC_IDS)}", F.count(F.lit(1)).alias("rows"))
    return top_countries(country_stats(observed), 10)


def history_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the archive, duplicates and nulls included."""
    return count_rows(read_history(spark, tables_dir))


def history_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country report count, mean and top speed over the whole archive."""
    return country_stats(read_history(spark, tables_dir))


def ranked_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All countries numbered by report count, ties by name, null country last."""
    stats = country_stats(read_history(spark, tables_dir))
    ranked = stats.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order("total_flights"))))
    return ranked.select("rank", COUNTRY, "total_flights", "avg_velocity", "max_velocity")


def recent_country_stats(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-country report count and mean speed over the hour before ``as_of``, ranked."""
    stats = recent_stats(read_history(spark, tables_dir), as_of)
    ranked = stats.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order("flight_count"))))
    return ranked.select("rank", COUNTRY, "flight_count", "avg_velocity")


def recent_states_last_hour(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Archived reports fetched at or after one hour before ``as_of``."""
    rows = recent(read_history(spark, tables_dir), as_of)
    return rows.select("icao24", "time_position", "fetch_time", "velocity")


def states_in_wide_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived reports inside the wide area box."""
    rows = within_box(read_history(spark, tables_dir), WIDE_BOX)
    return rows.select("icao24", "time_position", "latitude", "longitude", "fetch_time")


def states_in_narrow_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived reports inside the narrow area box."""
    rows = within_box(read_history(spark, tables_dir), NARROW_BOX)
    return rows.select("icao24", "time_position", "latitude", "longitude", "fetch_time")


def history_window_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five-minute window of snapshot time and country: count and mean speed."""
    return window_country_stats(read_history(spark, tables_dir), "fetch_time", "5 minutes")


def history_dedupe_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per (icao24, time_position): earliest snapshot, then smallest last_contact."""
    rows = read_history(spark, tables_dir).where(F.col("time_position").isNotNull())
    kept = first_per_key(
        rows,
        key=["icao24", "time_position"],
        order=["fetch_time", "last_contact"],
        keep=[COUNTRY, "velocity"],
    )
    return kept.select("icao24", "time_position", "last_contact", "fetch_time", COUNTRY, "velocity")


def stale_position_reports(spark: SparkSession, tables_dir: str, lag_seconds: int = 300) -> DataFrame:
    """Per aircraft: reports, reports whose position is older than the snapshot by more than
    ``lag_seconds``, and the largest such lag.

    A transponder parked on the ground keeps repeating an old position; it
    shows up here with most of its reports stale. Only aircraft with at
    least one stale report are returned.
    """
    rows = read_history(spark, tables_dir).where(F.col("time_position").isNotNull())
    lag = F.unix_seconds("fetch_time") - F.col("time_position")
    stats = rows.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(lag > lag_seconds).alias("stale_reports"),
        F.max(lag).alias("max_lag_seconds"),
    )
    return stats.where(F.col("stale_reports") > 0)


def aircraft_track_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: int = 600) -> DataFrame:
    """Per aircraft, gaps of more than ``min_gap_seconds`` between consecutive position times.

    Coverage holes in the archive: an aircraft that stops reporting and
    reappears later. Repeated reports of one position count once.
    """
    return tracks.position_gaps(tracks.distinct_positions(read_history(spark, tables_dir)), min_gap_seconds)


def country_hour_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin country and UTC hour of snapshot time: reports and distinct aircraft.

    The distinct count is exact; Spark plans it as an aggregation on
    (country, hour, aircraft) first, so each task pre-reduces its rows.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetch_time") / 3600) * 3600).alias("hour")
    return read_history(spark, tables_dir).groupBy(COUNTRY, hour).agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("icao24").alias("aircraft")
    )


# Transponder codes that declare an emergency: unlawful interference, radio
# failure, general emergency.
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]


def emergency_squawks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft and UTC hour of snapshot time: reports squawking an emergency code.

    The code filter reaches the Parquet scan as a pushed ``In`` filter.
    """
    rows = read_history(spark, tables_dir).where(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetch_time") / 3600) * 3600).alias("hour")
    return rows.groupBy("icao24", hour, "squawk").agg(F.count(F.lit(1)).alias("reports"))


def callsign_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an aircraft's callsign within a UTC day of snapshot time.

    Callsigns are stripped and empty ones left out. One row per change gives the
    previous and the new callsign and when the new one was reported, also when an
    aircraft returns to an earlier callsign. Reports are first reduced to one row per
    aircraft, snapshot time and callsign, so a day's window holds no more rows than
    the day has snapshots, however often an aircraft is reported.
    """
    seen = read_history(spark, tables_dir).select(
        "icao24", "fetch_time", strip_white(F.col("callsign")).alias("callsign")
    ).where(F.col("callsign") != "").distinct().withColumn("day", utc_date("fetch_time"))
    order = Window.partitionBy("icao24", "day").orderBy("fetch_time", "callsign")
    changes = seen.withColumn("previous_callsign", F.lag("callsign").over(order))
    return changes.where(F.col("previous_callsign") != F.col("callsign")).select(
        "icao24", "day", "previous_callsign", "callsign", F.col("fetch_time").alias("changed_at")
    )


def archive_by_date(df: DataFrame, path: str) -> DataFrame:
    """Write archive rows as Parquet folders by UTC date of fetch time; return the written data."""
    write_parquet_by_date(df, path, "fetch_time", mode="overwrite")
    schema = T.StructType(list(HISTORY_SCHEMA.fields) + [T.StructField("date", T.DateType(), True)])
    return df.sparkSession.read.schema(schema).parquet(path)


def archive_states_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the archive into date-partitioned Parquet under the shared folder and read it back."""
    return archive_by_date(read_history(spark, tables_dir), run_dir(spark, "archive_by_date"))


def country_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country aggregates kept current from per-batch partials.

    Archive files are taken as a stream: each micro-batch of new files is reduced to
    its partials, stored under the id that the stream's checkpoint gives it. A retried
    batch replaces its own partials, and rows of one hour may arrive in any number of
    batches. The read merges what is stored.
    """
    base = run_dir(spark, "country_rollup")
    arrivals = spark.readStream.schema(HISTORY_SCHEMA).parquet(table_glob(tables_dir, HISTORY_TABLE))
    rollup.start_rollup(arrivals, f"{base}/partials", f"{base}/checkpoint").awaitTermination()
    return rollup.read_rollup(spark, f"{base}/partials").select(
        COUNTRY, "total_flights", "velocity_count", "velocity_sum", "max_velocity", "avg_velocity"
    )


# Reference SQL of the archive jobs, over a view named state_history. It
# states the same results in plain SQL and is what the tests compare with.
_VALID_SPEED = "CASE WHEN NOT isnan(velocity) THEN velocity END"

COUNTRY_STATS_SQL = f"""
SELECT origin_country, count(*) AS total_flights, avg({_VALID_SPEED}) AS avg_velocity,
       max({_VALID_SPEED}) AS max_velocity
FROM state_history GROUP BY origin_country
"""

COUNTRY_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({COUNTRY_STATS_SQL}) ORDER BY rank LIMIT 10
"""

RANKED_COUNTRY_STATS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({COUNTRY_STATS_SQL})
"""

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM state_history"

RECENT_COUNTRY_STATS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank, *
FROM (SELECT origin_country, count(*) AS flight_count, avg({_VALID_SPEED}) AS avg_velocity
      FROM state_history WHERE fetch_time >= TIMESTAMPTZ '2026-06-02 11:00:00+00'
      GROUP BY origin_country)
"""

RECENT_STATES_SQL = """
SELECT icao24, time_position, fetch_time, velocity FROM state_history
WHERE fetch_time >= TIMESTAMPTZ '2026-06-02 11:00:00+00'
"""

WIDE_BOX_SQL = """
SELECT icao24, time_position, latitude, longitude, fetch_time FROM state_history
WHERE latitude BETWEEN 35 AND 70 AND longitude BETWEEN -10 AND 40
"""

NARROW_BOX_SQL = """
SELECT icao24, time_position, latitude, longitude, fetch_time FROM state_history
WHERE latitude BETWEEN 35 AND 60 AND longitude BETWEEN -10 AND 30
"""

WINDOW_COUNTRY_STATS_SQL = f"""
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 300) AS window_end, origin_country,
       count(*) AS flight_count, avg({_VALID_SPEED}) AS avg_velocity
FROM (SELECT *, CAST(floor(epoch(fetch_time) / 300) AS BIGINT) AS w FROM state_history)
GROUP BY w, origin_country
"""

DEDUPE_STATES_SQL = """
SELECT icao24, time_position, last_contact, fetch_time, origin_country, velocity FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24, time_position
                               ORDER BY fetch_time, last_contact, origin_country NULLS FIRST, velocity NULLS FIRST) AS rn
  FROM state_history WHERE time_position IS NOT NULL)
WHERE rn = 1
"""

ROLLUP_SQL = f"""
SELECT origin_country, count(*) AS total_flights, count({_VALID_SPEED}) AS velocity_count,
       sum({_VALID_SPEED}) AS velocity_sum, max({_VALID_SPEED}) AS max_velocity,
       avg({_VALID_SPEED}) AS avg_velocity
FROM state_history GROUP BY origin_country
"""

STALE_POSITIONS_SQL = """
SELECT icao24, count(*) AS reports,
       count(*) FILTER (WHERE epoch(fetch_time) - time_position > 300) AS stale_reports,
       max(CAST(epoch(fetch_time) AS BIGINT) - time_position) AS max_lag_seconds
FROM state_history WHERE time_position IS NOT NULL
GROUP BY icao24 HAVING count(*) FILTER (WHERE epoch(fetch_time) - time_position > 300) > 0
"""

TRACK_GAPS_SQL = """
SELECT icao24, gap_start, gap_end, gap_end - gap_start AS gap_seconds FROM (
  SELECT icao24, lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position) AS gap_start,
         time_position AS gap_end
  FROM (SELECT DISTINCT icao24, time_position FROM state_history WHERE time_position IS NOT NULL))
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 600
"""

COUNTRY_HOUR_TRAFFIC_SQL = """
SELECT origin_country, to_timestamp(floor(epoch(fetch_time) / 3600) * 3600) AS hour,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM state_history GROUP BY 1, 2
"""

EMERGENCY_SQUAWKS_SQL = """
SELECT icao24, to_timestamp(floor(epoch(fetch_time) / 3600) * 3600) AS hour, squawk, count(*) AS reports
FROM state_history WHERE squawk IN ('7500', '7600', '7700') GROUP BY 1, 2, 3
"""

CALLSIGN_CHANGES_SQL = r"""
WITH seen AS (
  SELECT DISTINCT icao24, CAST(timezone('UTC', fetch_time) AS DATE) AS day, fetch_time,
         regexp_replace(callsign, '^\s+|\s+$', '', 'g') AS callsign
  FROM state_history WHERE regexp_replace(callsign, '^\s+|\s+$', '', 'g') <> '')
SELECT icao24, day, previous_callsign, callsign, fetch_time AS changed_at FROM (
  SELECT *, lag(callsign) OVER (PARTITION BY icao24, day ORDER BY fetch_time, callsign) AS previous_callsign
  FROM seen)
WHERE previous_callsign <> callsign
"""

ARCHIVE_BY_DATE_SQL = "SELECT *, CAST(timezone('UTC', fetch_time) AS DATE) AS date FROM state_history"


__all__ = [
    "DEFAULT_AS_OF",
    "archive_by_date",
    "archive_states_by_date",
    "country_stats_rollup",
    "country_top10_report",
    "history_country_stats",
    "history_country_top10",
    "history_dedupe_states",
    "history_row_count",
    "history_window_country_stats",
    "ranked_country_stats",
    "recent_country_stats",
    "recent_states_last_hour",
    "states_in_narrow_box",
    "states_in_wide_box",
    "utc_date",
]
