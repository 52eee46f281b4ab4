"""Which position reports reached which store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import STORED_KEY

PUBLISHED, ARCHIVED, STORED = 1, 2, 4


def key_sources(published: DataFrame, archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Every (icao24, time_position) once, with ``sources``, the sum of the stores that hold it.

    One aggregation finds this for all three; a key that is repeated many times
    costs each task one row.
    """
    marked = [df.select(*STORED_KEY, F.lit(bit).alias("bit")) for df, bit in ((published, PUBLISHED), (archived, ARCHIVED), (stored, STORED))]
    keys = reduce(DataFrame.unionByName, marked).where("icao24 is not null and time_position is not null")
    return keys.groupBy(*STORED_KEY).agg(F.bit_or("bit").alias("sources"))


def delivery_by_hour(keys: DataFrame) -> DataFrame:
    """For each hour of position time, how many keys each store has and how many are missing where."""
    has = lambda bit: F.col("sources").bitwiseAND(bit) != 0
    counts = {"published": has(PUBLISHED), "archived": has(ARCHIVED), "stored": has(STORED),
              "published_not_stored": has(PUBLISHED) & ~has(STORED), "archived_not_stored": has(ARCHIVED) & ~has(STORED),
              "stored_only": F.col("sources") == STORED}
    hour = F.timestamp_seconds(F.floor(F.col("time_position") / 3600) * 3600).alias("hour")
    return keys.groupBy(hour).agg(*(F.count_if(c).alias(name) for name, c in counts.items()))
