"""Schemas, field lists and presets shared by every job.

A state vector is one observation of one aircraft. Its 17 fields arrive in a
fixed positional order (the order of the stored table's columns); the stored
table adds ``ingestion_time`` and the archive adds ``fetch_time``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 17 state fields in positional order, with the Spark type of each.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.IntegerType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
]

STATE_COLUMNS: list[str] = [name for name, _ in STATE_FIELDS]

STATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])

# The seven measures that the stored table keeps as doubles and that ingest
# accepts as JSON numbers or as numeric text.
MEASURES: list[str] = [
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "geo_altitude",
]

STRING_FIELDS = [n for n, t in STATE_FIELDS if isinstance(t, T.StringType)]
INTEGER_FIELDS = [n for n, t in STATE_FIELDS if isinstance(t, (T.LongType, T.IntegerType))]
BOOLEAN_FIELDS = [n for n, t in STATE_FIELDS if isinstance(t, T.BooleanType)]

# Stored table: the 17 fields, position_source narrowed to SMALLINT, and the
# write time of the batch that stored the row.
STORED_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.ShortType() if n == "position_source" else t) for n, t in STATE_FIELDS
] + [("ingestion_time", T.TimestampType())]
STORED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORED_FIELDS])
STORED_KEY = ["icao24", "time_position"]

# Column limits of the stored table (characters, not bytes).
MAX_LENGTHS = {"icao24": 10, "callsign": 20, "origin_country": 100, "squawk": 10}
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Archive: the 17 fields plus the time of the snapshot that reported the row.
HISTORY_SCHEMA = T.StructType(
    list(STATE_SCHEMA.fields) + [T.StructField("fetch_time", T.TimestampType(), True)]
)

# Columns of a record read from a Kafka topic.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]

# Row image of the statistics table carried by change events; times are epoch
# microseconds as the change feed sends them.
STATISTICS_ROW = T.StructType(
    [
        T.StructField("stat_id", T.LongType(), True),
        T.StructField("origin_country", T.StringType(), True),
        T.StructField("window_start", T.LongType(), True),
        T.StructField("flight_count", T.LongType(), True),
        T.StructField("avg_velocity", T.DoubleType(), True),
        T.StructField("max_velocity", T.DoubleType(), True),
        T.StructField("updated_at", T.LongType(), True),
    ]
)

# Landed API responses.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Map messages carry five fields under their own names.
MAP_FIELD_NAMES = {"lat": "latitude", "lon": "longitude", "speed": "velocity", "alt": "baro_altitude"}


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box with inclusive edges."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Area presets the collector requests from the API.
WIDE_BOX = Box(lat_min=35.0, lat_max=70.0, lon_min=-10.0, lon_max=40.0)
NARROW_BOX = Box(lat_min=35.0, lat_max=60.0, lon_min=-10.0, lon_max=30.0)

# The collector publishes at most this many states per response.
SNAPSHOT_HEAD = 101

# Ingest writes at most this many records per write batch.
WRITE_BATCH_ROWS = 100

# Characters stripped from both ends of a callsign: Unicode white space plus
# the information separators U+001C..U+001F, as Python's str.strip() does.
STRIP_CHARS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = r"(?U)^" + STRIP_CHARS + r"+|" + STRIP_CHARS + r"+$"

# Text holding a decimal number: optional sign, digits with an optional
# fraction, an optional exponent, surrounding white space allowed.
NUMERIC_TEXT_PATTERN = (
    r"(?U)^" + STRIP_CHARS + r"*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + STRIP_CHARS + r"*$"
)
