"""Batch jobs that rebuild traffic from the archive: flights, airfields, routes, close approaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import airfields, approaches, flights, speeds
from skyledger.session import written
from skyledger.sources.tables import read_history


def close_approaches(spark: SparkSession, tables_dir: str, max_km: float = 50, max_metres: float = 3000) -> DataFrame:
    """Pairs of aircraft that came within ``max_km`` and ``max_metres`` of each other in the air."""
    return approaches.close_approaches(read_history(spark, tables_dir), max_km, max_metres)


def reconstruct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single flights: when and where each began and ended, and how far it went."""
    return flights.flights(read_history(spark, tables_dir))


def traffic_playback(spark: SparkSession, tables_dir: str, step: int = 600) -> DataFrame:
    """Where each aircraft in flight was every ``step`` seconds."""
    return flights.playback(read_history(spark, tables_dir), step)


def peak_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of every hour: how many flights were in progress at once, and when."""
    return flights.busiest_moments(reconstruct_flights(spark, tables_dir))


def find_airfields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airfields in use, found from the places where aircraft report being on the ground."""
    return airfields.airfields(read_history(spark, tables_dir))


def airfield_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which airfields are linked by flights, how often each route is flown and how long it takes."""
    places = airfields.airfield_places(airfields.ground_reports(read_history(spark, tables_dir)))
    return airfields.routes(reconstruct_flights(spark, tables_dir), written(places, "airfield-places"))


def estimate_missing_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated speeds of reports without one, and of every tenth second, whose speeds are held out to judge the rest."""
    return speeds.estimate_speeds(read_history(spark, tables_dir), F.col("time_position") % 10 == 0)
