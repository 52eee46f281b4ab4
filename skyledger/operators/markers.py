"""Map markers from map-topic messages.

A map message is a JSON object with ``callsign``, ``lat``, ``lon``, ``speed``
(m/s) and ``alt`` (m). Messages without a usable position are dropped; the
rest become markers with a colour by speed and an HTML popup. Every message
counts: there is no per-aircraft deduplication.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.functions.text import marker_popup, speed_band
from skyledger.operators.messages import DOC, json_objects
from skyledger.schemas import RECORD_ID

_METRIC_IDS = itertools.count()


def positioned(records: DataFrame) -> DataFrame:
    """Map messages with numeric, non-zero ``lat`` and ``lon``, under the state field names.

    Output: record coordinates, ``callsign`` (string as sent, else null),
    ``latitude``, ``longitude``, ``velocity``, ``baro_altitude`` (JSON
    numbers, else null).
    """
    staged, m = J.with_members(json_objects(records), DOC, ["callsign", "lat", "lon", "speed", "alt"])
    decoded = staged.select(
        *RECORD_ID,
        m.string("callsign").alias("callsign"),
        m.typed("lat", T.DoubleType()).alias("latitude"),
        m.typed("lon", T.DoubleType()).alias("longitude"),
        m.typed("speed", T.DoubleType()).alias("velocity"),
        m.typed("alt", T.DoubleType()).alias("baro_altitude"),
    )
    # A plain comparison drops nulls too, as the position test requires.
    has_position = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    counted = decoded.observe(
        f"map_positions_{next(_METRIC_IDS)}",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce(has_position, F.lit(False))).alias("positioned"),
    )
    return counted.where(has_position)


def with_speed_band(df: DataFrame) -> DataFrame:
    return df.withColumn("speed_band", speed_band(F.col("velocity")))


def with_popup(df: DataFrame) -> DataFrame:
    return df.withColumn("popup", marker_popup(F.col("callsign"), F.col("velocity"), F.col("baro_altitude")))


def map_markers(records: DataFrame) -> DataFrame:
    """One marker per positioned message: position, colour and popup."""
    markers = with_popup(with_speed_band(positioned(records)))
    return markers.select(*RECORD_ID, "latitude", "longitude", "speed_band", "popup")


def band_counts(markers: DataFrame) -> DataFrame:
    """Marker count per speed colour."""
    return markers.groupBy("speed_band").agg(F.count(F.lit(1)).alias("markers"))
