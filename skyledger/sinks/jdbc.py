"""Appending rows to a table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import WRITE_BATCH_ROWS
from skyledger.session import ensure_checkpoint_dir


def write_jdbc(df: DataFrame, url: str, table: str, batch_rows: int = WRITE_BATCH_ROWS,
               column_types: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table``, sending inserts in batches of ``batch_rows``.

    Each Spark task opens its own connection and commits its own rows, so a
    retried task can repeat its rows: callers make appends idempotent by
    removing already stored keys first (``operators.messages.new_keys_only``).
    ``column_types`` overrides column types used when the table is created.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_rows))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_new_keys_jdbc(rows: DataFrame, url: str, table: str, key: list[str], range_col: str,
                         batch_rows: int = WRITE_BATCH_ROWS, column_types: str | None = None,
                         properties: dict[str, str] | None = None) -> int:
    """Append only rows whose ``key`` the table does not hold yet; returns the rows appended.

    The table's keys are read with the rows' ``range_col`` bounds as a filter
    that the JDBC source pushes into its query, so only the matching slice
    of a large table is read. Sending the same rows again appends nothing.
    The rows are materialized once (checkpointed) so that the key test and
    the append see the same rows; one writer at a time is assumed.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    staged = rows.checkpoint(eager=True)
    low, high = staged.agg(F.min(range_col), F.max(range_col)).first()
    if low is None:
        return 0
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    try:
        existing = reader.load().where(F.col(range_col).between(low, high)).select(*key)
    except Exception as exc:  # the table does not exist before the first append
        if "does not exist" not in str(exc) and "TABLE_OR_VIEW_NOT_FOUND" not in str(exc):
            raise
        existing = None
    fresh = staged if existing is None else staged.join(existing, key, "left_anti")
    count = fresh.count()
    if count:
        write_jdbc(fresh, url, table, batch_rows, column_types, properties)
    return count
