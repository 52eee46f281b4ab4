"""Reading the stored table over JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_range(spark: SparkSession, url: str, table: str, first: dt.date, last: dt.date,
                    partitions: int = 16, column: str = "ingestion_time",
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``table`` whose ``column`` falls on a UTC date in ``[first, last]``.

    The range is read in ``partitions`` parallel slices of ``column``, and
    the same bounds are applied as a filter that the JDBC source pushes into
    each slice's WHERE clause, so the database returns only the range.
    """
    lower = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    upper = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("partitionColumn", column).option("numPartitions", str(partitions))
    reader = reader.option("lowerBound", lower.strftime("%Y-%m-%d %H:%M:%S"))
    reader = reader.option("upperBound", upper.strftime("%Y-%m-%d %H:%M:%S"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    rows = reader.load()
    return rows.where((F.col(column) >= F.lit(lower)) & (F.col(column) < F.lit(upper)))
