"""Current positions, published messages, served statistics, delivery audit and estimated speeds against brute force."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute_states as brute
from oracle import normalize, rows_of_spark
from skyledger.operators import speeds
from skyledger.plans import history, stored, streams
from skyledger.schemas import STATE_COLUMNS, TOPIC_RECORD_SCHEMA
from skyledger.sources.tables import read_history
from skyledger.sources.topics import landed_stream
from skyledger.streaming import jobs, positions


@pytest.fixture(scope="module")
def valid(sf01):
    """(record, row) of every record that may be stored, in order of arrival."""
    records = sorted(brute.records(sf01), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    found = [(r, brute.reason_and_row(r)) for r in records]
    return [(r, row) for r, (reason, row) in found if reason is None]


def _placed(row):
    return row["latitude"] not in (None, 0) and row["longitude"] not in (None, 0)


def _current(valid):
    newest = {}
    for record, row in valid:
        if _placed(row) and row["time_position"] > newest.get(row["icao24"], (-math.inf,))[0]:
            newest[row["icao24"]] = (row["time_position"], record["partition"], record["offset"], row["latitude"], row["callsign"])
    return newest


def _found(df):
    return {r.icao24: (r.time_position, r.partition, r.offset, r.latitude, r.callsign) for r in df.collect()}


def test_current_positions(spark, sf01, valid):
    assert _found(streams.current_aircraft_positions(spark, sf01)) == _current(valid)


def test_current_positions_of_any_split_with_restart_and_replay(spark, sf01, valid, tmp_path):
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{sf01}/state_messages.parquet")
    run = jobs.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "positions"))
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    for i in range(3):  # late records come with every start
        records.where(part == i).write.mode("append").parquet(str(tmp_path / "topic"))
        streams._drain(positions.start_current_positions(landed_stream(spark, str(tmp_path / "topic")), run))
    positions.refresh_positions(records.where(part == 0), run.output)
    assert _found(positions.current_positions(spark, run.output).rows()) == _current(valid)


def test_map_messages(spark, sf01, valid):
    want = {(r["partition"], r["offset"]): {k: v for k, v in zip(
        ("callsign", "lat", "lon", "speed", "alt"), (row[c] for c in ("callsign", "latitude", "longitude", "velocity", "baro_altitude"))) if v is not None}
        for r, row in valid if _placed(row)}
    got = streams.publish_map_positions(spark, sf01).collect()
    assert len(got) == len(want) and {(r.partition, r.offset): json.loads(r.value) for r in got} == want


def test_processed_flights_once_each_in_any_split(spark, sf01, valid, tmp_path):
    first = {}
    for record, row in valid:
        first.setdefault((row["icao24"], row["time_position"]), (record, row))
    want = {(r["partition"], r["offset"]): row for r, row in first.values()}
    got = {(r.partition, r.offset): json.loads(r.value) for r in streams.publish_processed_flights(spark, sf01).collect()}
    assert got.keys() == want.keys()
    want = {k: row | {"sensors": row["sensors"] and list(row["sensors"])} for k, row in want.items()}
    assert all(len(v) == 18 and {c: v[c] for c in STATE_COLUMNS} == {c: want[k][c] for c in STATE_COLUMNS} for k, v in got.items())

    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{sf01}/state_messages.parquet")
    middle = records.agg(F.percentile("offset", 0.5)).first()[0]
    sent = []
    for number, half in enumerate([F.col("offset") <= middle, F.col("offset") > middle, F.col("offset") > middle]):  # the last is a replay
        positions.publish_processed_batch(records.where(half), min(number, 1), str(tmp_path / "published"), str(tmp_path / "classified"), "q",
                                          lambda df: sent.append(df.count()))
    kept = positions.read_appended(spark, str(tmp_path / "published"), positions.PROCESSED_SCHEMA)
    assert kept.count() == kept.select("icao24", "time_position").distinct().count() == len(want) == sent[0] + sent[1]
    assert sent[1] == sent[2]


def test_served_statistics(spark, sf01, valid):
    import datetime as dt

    got = streams.serve_country_statistics(spark, sf01)
    other = spark.newSession()
    assert rows_of_spark(other.table("country_statistics")) == rows_of_spark(got)
    assert other.table("flights_streaming").count() == len(valid)
    assert other.table("flights_batch").count() == read_history(spark, sf01).count()
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)  # after all data: the archive alone
    assert rows_of_spark(streams.serve_country_statistics(spark, sf01, late)) == rows_of_spark(history.history_country_stats(spark, sf01))
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    counts = {r.origin_country: r.total_flights for r in streams.serve_country_statistics(spark, sf01, early).collect()}
    assert counts == Counter(row["origin_country"] for _, row in valid)


def test_delivery_audit(spark, sf01, valid):
    keys = lambda df: {(r.icao24, r.time_position) for r in df.collect() if r.icao24 is not None and r.time_position is not None}
    published = {(row["icao24"], row["time_position"]) for _, row in valid}
    archived, kept = keys(read_history(spark, sf01)), keys(spark.read.parquet(f"{sf01}/flights_raw.parquet"))
    want = defaultdict(lambda: [0] * 6)
    for key in published | archived | kept:
        p, a, s = key in published, key in archived, key in kept
        for i, counts in enumerate((p, a, s, p and not s, a and not s, s and not p and not a)):
            want[key[1] // 3600 * 3600 * 1_000_000][i] += counts
    assert {normalize(r.hour): list(r[1:]) for r in stored.reconcile_state_stores(spark, sf01).collect()} == want


def test_estimated_speeds(spark, sf01):
    df = read_history(spark, sf01)
    held = F.col("time_position") % 10 == 0
    got = {(r.icao24, r.time_position): r for r in speeds.estimate_speeds(df, held).collect()}
    known, learned = defaultdict(list), []
    keys = set()
    for r in df.collect():
        if r.time_position is not None:
            keys.add((r.icao24, r.time_position))
            if r.velocity is not None and not math.isnan(r.velocity):
                known[r.icao24, r.time_position].append(r.velocity)
                learned += [r.velocity] * (r.time_position % 10 > 0)
    assert got.keys() == {k for k in keys if k[1] % 10 == 0 or k not in known}
    assert all(r.estimated_velocity >= 0 and r.held_out == (r.time_position % 10 == 0) for r in got.values())
    truth = {k: sum(v) / len(v) for k, v in known.items() if k[1] % 10 == 0}
    guess = sum(learned) / len(learned)
    error = sum(abs(got[k].estimated_velocity - v) for k, v in truth.items())
    assert error <= 0.2 * sum(abs(guess - v) for v in truth.values())
    # Speeds of held-out keys change no estimate.
    other = speeds.estimate_speeds(df.withColumn("velocity", F.when(held, F.lit(9e9)).otherwise(F.col("velocity"))), held)
    assert {(r.icao24, r.time_position): r.estimated_velocity for r in other.collect() if r.held_out} == pytest.approx(
        {k: r.estimated_velocity for k, r in got.items() if r.held_out})
    assert speeds.estimate_speeds(df.limit(0), held).count() == 0
