"""The analytics table: a catalog table loaded by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_analytics_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                          mode: str = "append") -> None:
    """Load ``df`` into catalog table ``name`` as Parquet, optionally partitioned.

    A JDBC analytics store takes ``sinks.jdbc.write_jdbc`` instead.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def serve_folder(spark: SparkSession, name: str, path: str, columns: str) -> DataFrame:
    """Let catalog table ``name`` show the Parquet files at ``path``; returns the table.

    A table that is there already is pointed to the new folder, so sessions that query it
    by name find the old rows or the new ones, and no files are removed.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
