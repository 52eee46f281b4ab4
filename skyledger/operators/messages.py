"""Decoding, validating and converting state topic records.

A record's value is UTF-8 JSON text. ``parse_records`` parses it once into a
VARIANT; every later step reads typed members from that document with
built-in expressions. ``classify_states`` gives each record its rejection
reason under the stored table's rules together with the cleaned row that
would be stored, so the valid rows and the quarantine come from one pass.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.functions.text import clean_callsign, coerce_member, display_label
from skyledger.operators.dedupe import first_per_key
from skyledger.schemas import (
    MAX_LENGTHS,
    MEASURES,
    RECORD_ID,
    SMALLINT_MAX,
    SMALLINT_MIN,
    STATE_COLUMNS,
    STATE_FIELDS,
    STORED_KEY,
)

TEXT, DOC, REASON = "text", "doc", "reason"

# Rejection reasons, in the order they are tested.
MALFORMED, NOT_OBJECT, BAD_NUMBER, NULL_KEY, TOO_LONG, OUT_OF_RANGE = (
    "malformed",
    "not_object",
    "bad_number",
    "null_key",
    "too_long",
    "out_of_range",
)

REASONS = [MALFORMED, NOT_OBJECT, BAD_NUMBER, NULL_KEY, TOO_LONG, OUT_OF_RANGE]

_METRIC_IDS = itertools.count()

# Arrival order of topic records.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``text`` (the value as UTF-8) and ``doc`` (its strict JSON parse, or null).

    The parse is followed by observed metrics (records, malformed values,
    JSON objects). Besides reporting input quality, the metrics node keeps
    later filters on the document from being pushed below the parse, which
    would parse every value a second time inside the filter.
    """
    parsed = J.with_parsed(records.withColumn(TEXT, J.utf8_text("value")), TEXT, DOC)
    return _with_parse_metrics(parsed, F.col(DOC).isNull(), F.coalesce(J.is_object(F.col(DOC)), F.lit(False)))


def _with_parse_metrics(parsed: DataFrame, malformed: Column, is_object: Column) -> DataFrame:
    return parsed.observe(
        f"parsed_records_{next(_METRIC_IDS)}",
        F.count(F.lit(1)).alias("records"),
        F.count_if(malformed).alias("malformed"),
        F.count_if(is_object).alias("objects"),
    )


def json_objects(records: DataFrame) -> DataFrame:
    """Records whose value is a strict JSON object (``{}`` included), with ``doc``."""
    return parse_records(records).where(J.is_object(F.col(DOC)))


def object_members(records: DataFrame, names: list[str]) -> tuple[DataFrame, J.Members]:
    """``json_objects`` with only the members ``names`` staged, for readers that need few of them.

    The members are read straight from the parse and the document is not kept.
    Metrics are observed as in ``parse_records``.
    """
    parsed = J.with_object(records.withColumn(TEXT, J.utf8_text("value")), TEXT, names, "_object", "_strict")
    observed = _with_parse_metrics(parsed, ~F.col("_strict"), F.col("_object").isNotNull())
    return J.stage_members(observed.where(F.col("_object").isNotNull()), "_object", names)


# Members every state conversion reads.
STATE_MEMBERS = [name for name, _ in STATE_FIELDS] + ["fetch_time"]


def staged_members(objects: DataFrame, names: list[str] | None = None) -> tuple[DataFrame, J.Members]:
    """``objects`` with each member's value and JSON type staged as columns."""
    return J.with_members(objects, DOC, names or STATE_MEMBERS)


def decode_states(objects: DataFrame) -> DataFrame:
    """The 17 declared fields, typed as a declared-schema parse types them.

    Record coordinates (topic, partition, offset) are kept when present.
    """
    ids = [c for c in RECORD_ID if c in objects.columns]
    staged, m = staged_members(objects, [n for n, _ in STATE_FIELDS])
    return staged.select(*ids, *[m.typed(name, dtype).alias(name) for name, dtype in STATE_FIELDS])


def coerce_numerics(objects: DataFrame) -> DataFrame:
    """The seven measures as doubles (numeric text accepted) and a ``bad_number`` flag."""
    staged, m = staged_members(objects, MEASURES)
    converted = [coerce_member(m, name) for name in MEASURES]
    bad = F.lit(False)
    for _, is_bad in converted:
        bad = bad | is_bad
    return staged.select(
        *RECORD_ID, *[num.alias(n) for n, (num, _) in zip(MEASURES, converted)], bad.alias("bad_number")
    )


def narrow_records(records: DataFrame, with_record_time: bool = False) -> DataFrame:
    """JSON-object records as aircraft, country, speed (a JSON number) and event time.

    With ``with_record_time`` the record ``timestamp`` and ``has_fetch_time``
    (the message carried an integer fetch time) are kept as well.
    """
    staged, m = object_members(records, ["icao24", "origin_country", "velocity", "fetch_time"])
    extra = [F.col("timestamp"), member_fetch_seconds(m).isNotNull().alias("has_fetch_time")]
    return staged.select(
        *RECORD_ID,
        m.string("icao24").alias("icao24"),
        m.string("origin_country").alias("origin_country"),
        m.typed("velocity", T.DoubleType()).alias("velocity"),
        member_event_time(m, F.col("timestamp")).alias("event_time"),
        *(extra if with_record_time else []),
    )


def callsigns(objects: DataFrame) -> DataFrame:
    """The cleaned callsign of each record."""
    staged, m = staged_members(objects, ["callsign"])
    return staged.select(*RECORD_ID, clean_callsign(m.string("callsign")).alias("callsign"))


def labels(objects: DataFrame) -> DataFrame:
    """The console label ``'callsign (icao24)'`` of each record."""
    staged, m = staged_members(objects, ["callsign", "icao24"])
    label = display_label(clean_callsign(m.string("callsign")), m.string("icao24"))
    return staged.select(*RECORD_ID, label.alias("label"))


def _converted_fields(m: J.Members) -> tuple[list[Column], Column, Column]:
    """Cleaned stored-row fields, the any-bad-measure flag, and whether position_source is an integer."""
    out: dict[str, Column] = {}
    bad = F.lit(False)
    for name, dtype in STATE_FIELDS:
        if name in MEASURES:
            number, is_bad = coerce_member(m, name)
            out[name] = number
            bad = bad | is_bad
        elif name == "callsign":
            out[name] = clean_callsign(m.string(name))
        elif name == "on_ground":
            out[name] = F.coalesce(m.typed(name, dtype), F.lit(False))
        elif name == "position_source":
            out[name] = m.typed(name, T.LongType())
        else:
            out[name] = m.typed(name, dtype)
    return [out[n].alias(n) for n in STATE_COLUMNS], bad, J.is_integer(m.json_type("position_source"))


def member_fetch_seconds(m: J.Members) -> Column:
    """The message's ``fetch_time`` key as epoch seconds, when an integer that is a valid time."""
    seconds = m.typed("fetch_time", T.LongType())
    # Years 1 to 9999; anything else cannot be a timestamp.
    return F.when(seconds.between(-62135596800, 253402300799), seconds)


def member_event_time(m: J.Members, record_time: Column) -> Column:
    """The message's ``fetch_time`` (integer epoch seconds) when present, else the record time."""
    return F.coalesce(F.timestamp_seconds(member_fetch_seconds(m)), record_time)


def classify_states(records: DataFrame) -> DataFrame:
    """Each record with its rejection ``reason`` (null when it may be stored) and converted fields.

    Output: the record columns, ``text``, the 17 fields as the stored table
    types them (position_source as smallint), ``reason`` and ``event_time``
    (the message's fetch time, else the record time).
    """
    parsed, m = staged_members(parse_records(records))
    doc = F.col(DOC)
    fields, bad, source_is_integer = _converted_fields(m)
    staged = parsed.select(
        *records.columns,
        TEXT,
        J.is_object(doc).alias("_is_object"),
        doc.isNull().alias("_malformed"),
        bad.alias("_bad"),
        source_is_integer.alias("_source_is_integer"),
        *fields,
        member_event_time(m, F.col("timestamp")).alias("event_time"),
    )
    too_long = F.lit(False)
    for name, limit in MAX_LENGTHS.items():
        too_long = too_long | F.coalesce(F.length(name) > limit, F.lit(False))
    source = F.col("position_source")
    out_of_range = F.col("_source_is_integer") & (
        source.isNull() | (source < SMALLINT_MIN) | (source > SMALLINT_MAX)
    )
    reason = (
        F.when(F.col("_malformed"), F.lit(MALFORMED))
        .when(~F.col("_is_object"), F.lit(NOT_OBJECT))
        .when(F.col("_bad"), F.lit(BAD_NUMBER))
        .when(F.col("icao24").isNull() | F.col("time_position").isNull(), F.lit(NULL_KEY))
        .when(too_long, F.lit(TOO_LONG))
        .when(out_of_range, F.lit(OUT_OF_RANGE))
    )
    classified = staged.select(
        *records.columns,
        TEXT,
        *[
            F.when(reason.isNull(), source.cast("smallint")).alias(n) if n == "position_source" else F.col(n)
            for n in STATE_COLUMNS
        ],
        reason.alias(REASON),
        F.col("event_time"),
    )
    return with_quality_metrics(classified)


def with_quality_metrics(classified: DataFrame) -> DataFrame:
    """Observe record and reject counts as the classified rows flow past.

    The counts reach query listeners (and a stream's progress reports)
    without a second pass. The metrics node also keeps later filters on the
    reason above it: the optimizer does not push predicates through observed
    metrics, so the decoding is computed once per record instead of being
    copied into every filter.
    """
    name = f"state_quality_{next(_METRIC_IDS)}"
    return classified.observe(
        name,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )


def valid_states(classified: DataFrame) -> DataFrame:
    """Records that may be stored."""
    return classified.where(F.col(REASON).isNull())


STATUS, VALID, REJECTED = "status", "valid", "rejected"


def write_classified(classified: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write classified records once, split into ``status=valid`` and ``status=rejected`` folders.

    The reason is computed once per record in this single pass. Splitting by
    a filter on the reason instead would make the optimizer copy the whole
    decoding into the filter and decode every record twice. Raw key and
    value bytes are not kept, and the text only for rejected records.
    """
    rejected = F.col(REASON).isNotNull()
    status = F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(VALID))
    # Only the quarantine needs the message text; valid rows keep their converted fields.
    slim = classified.drop("key", "value").withColumn(TEXT, F.when(rejected, F.col(TEXT)))
    slim.withColumn(STATUS, status).write.mode(mode).partitionBy(STATUS).parquet(path)


def read_split(spark, path: str, status: str, schema: T.StructType | None = None) -> DataFrame:
    """One side of a classified split written by ``write_classified``; ``schema`` is that of the rows written."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(STATUS, T.StringType())]))
    return reader.parquet(path).where(F.col(STATUS) == status).drop(STATUS)


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """Rejected records as the quarantine keeps them: coordinates, time, text, reason."""
    return rejected.select("topic", "partition", "offset", "timestamp", F.col(TEXT).alias("value"), REASON)


def first_arrivals(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (icao24, time_position): the first valid record by timestamp, partition, offset.

    Takes classified records; only those without a rejection reason compete.
    """
    keep = keep if keep is not None else [c for c in STATE_COLUMNS if c not in STORED_KEY]
    flagged = classified.withColumn("_valid", F.col(REASON).isNull())
    return first_per_key(flagged, key=STORED_KEY, order=ARRIVAL_ORDER, keep=keep, only_where="_valid")


def new_keys_only(rows: DataFrame, stored: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Rows whose (icao24, time_position) is not in ``stored``.

    With ``bounds`` (smallest and largest time) the stored keys are first cut to that
    time_position range; the bounds reach the stored table's scan as pushed
    filters, so a small batch reads only the matching slice of a large table.
    """
    keys = stored.select(*STORED_KEY)
    if bounds is not None:
        keys = keys.where(F.col("time_position").between(bounds[0], bounds[1]))
    return rows.join(keys, STORED_KEY, "left_anti")
