"""File sinks: Parquet partitioned by date, CSV per snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keep output files to a bounded size however large a date or snapshot gets.
MAX_RECORDS_PER_FILE = 5_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of a timestamp's hour in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / 86400).cast("int"))


def write_parquet_by(df: DataFrame, path: str, partition_col: str, mode: str = "append") -> None:
    """Write Parquet with one folder per value of ``partition_col``.

    No repartition by the column first: a hot date would then be written by
    a single task. Each task writes its own files into the folders it touches.
    """
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_parquet_by_date(df: DataFrame, path: str, time_col: str = "fetch_time", mode: str = "append") -> None:
    """Write rows as Parquet folders by UTC date of ``time_col``."""
    write_parquet_by(df.withColumn("date", utc_date(time_col)), path, "date", mode)


# CSV options that keep text exactly: no trimming of padding, doubled quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv_by(rows: DataFrame, groups: DataFrame, path: str, group_col: str, order_col: str) -> None:
    """Write one CSV file with a header for each value of ``group_col`` in ``groups``.

    The file lies in the folder ``<group_col>=<value>`` and holds the value's rows
    in the order of ``order_col``; a value without rows gets the header alone.
    """
    names = [c for c in rows.columns if c != group_col]
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    lines = rows.select(group_col, F.col(order_col).cast("long").alias("_at"), F.to_csv(F.struct(*names), options).alias("value"))
    headers = groups.select(group_col).distinct().select(group_col, F.lit(-1).cast("long").alias("_at"), F.lit(",".join(names)).alias("value"))
    (
        headers.unionByName(lines)
        .repartition(group_col)
        .sortWithinPartitions(group_col, "_at")
        .drop("_at")
        .write.mode("overwrite")
        .partitionBy(group_col)
        .text(path)
    )
