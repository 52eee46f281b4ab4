"""Landed API responses: outcomes, decoding and per-response caps.

A response body is ``{"time": EPOCH, "states": [[17 values], ...]}``. Each
state is a positional array in the stored table's column order. The states
array is handled as an array of VARIANT values inside each row (slicing,
filtering and counting use higher-order functions), so nothing here shuffles:
a response is decoded where it is read.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.schemas import STATE_FIELDS, Box

DOC, STATES, OUTCOME, EPOCH = "_doc", "_states", "outcome", "fetch_epoch"

HTTP_ERROR, UNPARSABLE, NO_STATES, EMPTY, OK = "http_error", "unparsable", "no_states", "empty", "ok"

_METRIC_IDS = itertools.count()


def is_entry(entry: Column) -> Column:
    """An entry counts unless it is null or an empty array."""
    return ~F.to_json(entry).isin("null", "[]")


def entry_value(entry: Column, pos: int) -> Column:
    """The entry's value at ``pos`` as a VARIANT; null past its end."""
    return F.variant_get(entry, f"$[{pos}]", "variant")


def entry_field(entry: Column, name: str) -> Column:
    """State field ``name`` of a positional entry, null when its JSON type does not fit."""
    for pos, (field, dtype) in enumerate(STATE_FIELDS):
        if field == name:
            return J.typed_value(entry_value(entry, pos), dtype)
    raise KeyError(name)


def entry_fields(entry: Column) -> list[Column]:
    return [entry_field(entry, name).alias(name) for name, _ in STATE_FIELDS]


def in_box(entry: Column, box: Box) -> Column:
    """True when the entry's latitude and longitude lie in ``box``; null coordinates are out."""
    lat, lon = entry_field(entry, "latitude"), entry_field(entry, "longitude")
    inside = lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)
    return F.coalesce(inside, F.lit(False))


def parse_responses(snapshots: DataFrame) -> DataFrame:
    """Each landed response with its outcome, snapshot time and states array.

    Adds ``fetch_epoch`` (the integer ``time``), the states as
    ``array<variant>`` and ``outcome``: http_error, unparsable, no_states,
    empty or ok.
    """
    parsed = J.with_parsed(snapshots, "body", DOC)
    d = F.col(DOC)
    time_value = J.member(d, "time")
    states_value = J.member(d, "states")
    staged = parsed.select(
        *snapshots.columns,
        J.is_object(d).alias("_is_object"),
        J.typed_value(time_value, T.LongType()).alias(EPOCH),
        F.try_variant_get(states_value, "$", "array<variant>").alias(STATES),
    )
    states = F.col(STATES)
    outcome = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(~F.coalesce(F.col("_is_object"), F.lit(False)) | F.col(EPOCH).isNull(), F.lit(UNPARSABLE))
        .when(states.isNull(), F.lit(NO_STATES))
        .when(~F.exists(states, is_entry), F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    classified = staged.withColumn(OUTCOME, outcome).drop("_is_object")
    # Outcome counts reach query listeners; the metrics node also keeps
    # filters on the outcome from re-parsing every body below it.
    return classified.observe(
        f"snapshot_outcomes_{next(_METRIC_IDS)}",
        F.count(F.lit(1)).alias("responses"),
        *[F.count_if(F.col(OUTCOME) == o).alias(o) for o in (HTTP_ERROR, UNPARSABLE, NO_STATES, EMPTY, OK)],
    )


def usable(responses: DataFrame) -> DataFrame:
    """Responses with status 200, an integer time and a states array."""
    return responses.where(F.col(OUTCOME).isin(EMPTY, OK))


def indexed_entries(states: Column) -> Column:
    """The states array as (pos, entry) structs, pos 0-based."""
    return F.transform(states, lambda e, i: F.struct(i.alias("pos"), e.alias("entry")))


def explode_entries(responses: DataFrame, entries: Column) -> DataFrame:
    """One row per (pos, entry) struct of ``entries``, other columns kept."""
    return responses.select("*", F.explode(entries).alias("_e")).select(
        "*", F.col("_e.pos").alias("pos"), F.col("_e.entry").alias("entry")
    ).drop("_e")


def entries_of(responses: DataFrame, head: int | None = None) -> DataFrame:
    """Non-empty entries of usable responses; with ``head``, only positions below it.

    ``posexplode`` keeps each entry's 0-based position; the emptiness test
    runs on the exploded rows inside generated code.
    """
    states = F.col(STATES)
    if head is not None:
        states = F.slice(states, 1, head)
    exploded = usable(responses).select("*", F.posexplode(states).alias("pos", "entry"))
    return exploded.where(is_entry(F.col("entry")))


def staged_entries(entries: DataFrame) -> tuple[DataFrame, J.Members]:
    """Entries with each positional value's variant and JSON type staged as columns."""
    return J.with_members(entries, "entry", [name for name, _ in STATE_FIELDS], prefix="_e", by_position=True)


def boxed_head(responses: DataFrame, box: Box, head: int | None) -> DataFrame:
    """Per usable response, the first ``head`` non-empty entries inside ``box``, by position."""
    kept = F.filter(indexed_entries(F.col(STATES)), lambda s: is_entry(s["entry"]) & in_box(s["entry"], box))
    if head is not None:
        kept = F.slice(kept, 1, head)
    return explode_entries(usable(responses), kept)


def fetch_time(epoch: Column | str = EPOCH) -> Column:
    """A snapshot's epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(F.col(epoch) if isinstance(epoch, str) else epoch)


def typed_states(entries: DataFrame) -> DataFrame:
    """Entries as snapshot_id, pos, the 17 typed fields and fetch_time."""
    staged, m = staged_entries(entries)
    return staged.select(
        "snapshot_id",
        F.col("pos").cast("int").alias("pos"),
        *[m.typed(name, dtype).alias(name) for name, dtype in STATE_FIELDS],
        fetch_time().alias("fetch_time"),
    )


def state_counts(responses: DataFrame, box: Box) -> DataFrame:
    """Per usable response: its time, its non-empty entries, and those inside ``box``."""
    states = F.col(STATES)
    return usable(responses).select(
        "snapshot_id",
        fetch_time().alias("fetch_time"),
        F.size(F.filter(states, is_entry)).cast("long").alias("n_states"),
        F.size(F.filter(states, lambda e: is_entry(e) & in_box(e, box))).cast("long").alias("n_in_box"),
    )


def outcome_counts(responses: DataFrame) -> DataFrame:
    return responses.groupBy(OUTCOME).agg(F.count(F.lit(1)).alias("responses"))
