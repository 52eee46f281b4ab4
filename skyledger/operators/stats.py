"""Country traffic statistics: per-country, per-window, recent, ranked, rolled up.

Every aggregate groups on a low-cardinality key, so Spark's partial
(map-side) aggregation shrinks each task's rows to one per group before the
shuffle. A country holding a third of all rows therefore costs no more in the
shuffle than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import Box

COUNTRY = "origin_country"


def valid_speed(velocity: Column | str = "velocity") -> Column:
    """Velocity with NaN turned into null, so averages and maxima skip it."""
    v = F.col(velocity) if isinstance(velocity, str) else velocity
    return F.when(~F.isnan(v), v)


def country_stats(df: DataFrame, count_name: str = "total_flights", with_max: bool = True) -> DataFrame:
    """Per ``origin_country``: row count, mean and maximum speed.

    Rows count as reports (not distinct aircraft), NaN and null speeds still
    count as reports but not in the speed measures, and a null country is its
    own group.
    """
    speed = valid_speed()
    measures = [F.count(F.lit(1)).alias(count_name), F.avg(speed).alias("avg_velocity")]
    if with_max:
        measures.append(F.max(speed).alias("max_velocity"))
    return df.groupBy(COUNTRY).agg(*measures)


def ranking_order(count_name: str) -> list[Column]:
    """Busiest first; ties by country in code-point order, null country last."""
    return [F.col(count_name).desc(), F.col(COUNTRY).asc_nulls_last()]


def rank_countries(stats: DataFrame, count_name: str = "total_flights") -> DataFrame:
    """Order country statistics busiest first, with a stable order for ties."""
    return stats.orderBy(*ranking_order(count_name))


def top_countries(stats: DataFrame, k: int = 10, count_name: str = "total_flights") -> DataFrame:
    """The first ``k`` countries of the ranking, numbered 1..k.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best ``k``),
    so the numbering runs over at most ``k`` rows.
    """
    top = stats.orderBy(*ranking_order(count_name)).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order(count_name))))
    return numbered.select(F.col("rank").cast("int").alias("rank"), *[c for c in stats.columns])


def within_box(df: DataFrame, box: Box, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows inside ``box``, edges included; null coordinates are outside.

    Plain comparisons on the columns, so Parquet gets them as pushed filters.
    """
    return df.where(
        (F.col(lat) >= box.lat_min)
        & (F.col(lat) <= box.lat_max)
        & (F.col(lon) >= box.lon_min)
        & (F.col(lon) <= box.lon_max)
    )


def recent(df: DataFrame, as_of: dt.datetime, interval: dt.timedelta = dt.timedelta(hours=1),
           time_col: str = "fetch_time") -> DataFrame:
    """Rows at or after ``as_of - interval``; there is no upper bound."""
    return df.where(F.col(time_col) >= F.lit(as_of - interval))


def recent_country_stats(df: DataFrame, as_of: dt.datetime, time_col: str = "fetch_time") -> DataFrame:
    """Per country over the trailing hour: report count and mean speed."""
    return country_stats(recent(df, as_of, time_col=time_col), count_name="flight_count", with_max=False)


def window_country_stats(df: DataFrame, time_col: str = "fetch_time", size: str = "5 minutes") -> DataFrame:
    """Per tumbling window (aligned to the epoch) and country: count and mean speed."""
    grouped = df.groupBy(F.window(time_col, size).alias("w"), F.col(COUNTRY))
    return grouped.agg(
        F.count(F.lit(1)).alias("flight_count"), F.avg(valid_speed()).alias("avg_velocity")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        COUNTRY,
        "flight_count",
        "avg_velocity",
    )


def count_rows(df: DataFrame, *by: str, name: str = "n_rows") -> DataFrame:
    """Row count in total, or per ``by`` columns."""
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))
