"""Gaps in an aircraft's position reports.

A per-aircraft window ordered by time would put every report of an aircraft
in one task, and one parked transponder can hold a large share of all
reports. Positions are first reduced to distinct (icao24, time_position);
since position times are whole seconds, an (aircraft, hour) window then holds
at most 3,600 rows however hot the aircraft. Gaps inside an hour come from
that window; gaps across hours come from a second window over one summary
row per (aircraft, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def distinct_positions(df: DataFrame) -> DataFrame:
    """Distinct (icao24, time_position) pairs with a position time."""
    return df.where(F.col("time_position").isNotNull()).select("icao24", "time_position").distinct()


def position_gaps(positions: DataFrame, min_gap_seconds: int, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Consecutive position times of each aircraft more than ``min_gap_seconds`` apart.

    Output: icao24, gap_start and gap_end (epoch seconds of the two reports)
    and gap_seconds. ``positions`` must hold distinct (icao24, time_position).
    """
    bucketed = positions.withColumn("_bucket", F.floor(F.col("time_position") / bucket_seconds))
    inside = bucketed.withColumn(
        "_previous", F.lag("time_position").over(Window.partitionBy("icao24", "_bucket").orderBy("time_position"))
    ).select("icao24", F.col("_previous").alias("gap_start"), F.col("time_position").alias("gap_end"))
    summary = bucketed.groupBy("icao24", "_bucket").agg(
        F.min("time_position").alias("_first"), F.max("time_position").alias("_last")
    )
    across = summary.withColumn(
        "_previous_last", F.lag("_last").over(Window.partitionBy("icao24").orderBy("_bucket"))
    ).select("icao24", F.col("_previous_last").alias("gap_start"), F.col("_first").alias("gap_end"))
    gaps = inside.unionByName(across).where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_seconds", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("gap_seconds") > min_gap_seconds)
