"""Aircraft that came close to each other in the air."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.geo import axes, distance_km, has_place, near_pairs
from skyledger.session import written

#: Seconds by which two positions may differ in time.
SECONDS_APART = 60


def airborne_positions(history: DataFrame) -> DataFrame:
    """Distinct positions in the air that have a time and an altitude."""
    columns = ["icao24", "time_position", "latitude", "longitude", "baro_altitude"]
    flying = history.where(~F.col("on_ground") & has_place() & F.col("icao24").isNotNull()
                           & F.col("time_position").isNotNull() & F.col("baro_altitude").isNotNull())
    return flying.select(*columns).distinct()


def close_approaches(history: DataFrame, max_km: float, max_metres: float) -> DataFrame:
    """Pairs of aircraft with positions within SECONDS_APART, ``max_km`` and ``max_metres`` of each other.

    One row a pair: how many pairs of positions are that close, the smallest
    distance among them and the earliest time in them. Only positions that share a
    cell of space, altitude and time are compared.
    """
    points = written(airborne_positions(history), "airborne-positions")
    values = [*axes(F.col("latitude"), F.col("longitude")), F.col("time_position"), F.col("baro_altitude")]
    # A little more than the limits, as cells are found with rounded numbers.
    reach = [max(max_km, 0.001) * 1.001] * 3 + [SECONDS_APART, max(max_metres, 0.001) * 1.001]
    pairs = near_pairs(points, values, reach).where("a.icao24 != b.icao24")
    apart = distance_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    close = pairs.where((F.abs(F.col("a.time_position") - F.col("b.time_position")) <= SECONDS_APART)
                        & (F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude")) <= max_metres)).withColumn("km", apart)
    return close.where(F.col("km") <= max_km).groupBy(
        F.least("a.icao24", "b.icao24").alias("icao24_a"), F.greatest("a.icao24", "b.icao24").alias("icao24_b")).agg(
        F.count(F.lit(1)).alias("approaches"), F.min("km").alias("min_distance_km"),
        F.timestamp_seconds(F.min(F.least("a.time_position", "b.time_position"))).alias("first_time"))
