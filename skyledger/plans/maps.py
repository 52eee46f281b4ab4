"""Batch jobs over the map topic: positioned messages, colours, popups, markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import markers as K
from skyledger.schemas import RECORD_ID
from skyledger.sources.tables import MAP_TOPIC_TABLE, read_topic_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, tables_dir, MAP_TOPIC_TABLE)


def positioned_map_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map messages with a usable position, under the state field names."""
    return K.positioned(_records(spark, tables_dir))


def speed_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed colour of each positioned map message."""
    return K.with_speed_band(K.positioned(_records(spark, tables_dir))).select(*RECORD_ID, "velocity", "speed_band")


def marker_popups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popup text of each map marker."""
    return K.with_popup(K.positioned(_records(spark, tables_dir))).select(*RECORD_ID, "popup")


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marker table: position, colour and popup per positioned message."""
    return K.map_markers(_records(spark, tables_dir))


def map_speed_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker count per speed colour."""
    return K.band_counts(K.map_markers(_records(spark, tables_dir)))
