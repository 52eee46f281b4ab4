"""Change capture and streaming jobs: order independence, replays, restarts, late data."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute_states as B
from oracle import assert_same
from skyledger.operators import cdc
from skyledger.plans import changes, messages, streams
from skyledger.schemas import HISTORY_SCHEMA, STATE_COLUMNS, STORED_SCHEMA, TOPIC_RECORD_SCHEMA
from skyledger.sources.topics import landed_stream
from skyledger.streaming import jobs


def _change(partition, offset, op, key, value):
    env = None if op is None else json.dumps({
        "before": None, "op": op, "ts_ms": offset, "source": {"ts_ms": offset},
        "after": None if op == "d" else {"stat_id": key, "origin_country": "X", "window_start": 0,
                                         "flight_count": value, "avg_velocity": None, "max_velocity": 1.0,
                                         "updated_at": 0},
    })
    ts = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    return ("cdc", partition, offset, ts, json.dumps({"stat_id": key}).encode(), env.encode() if env else None)


# Made up for the test: creates, an update, deletes with tombstones, a re-create.
TRACE = [
    _change(0, 1, "c", 1, 10), _change(0, 2, "c", 2, 20), _change(0, 3, "u", 1, 11),
    _change(0, 4, "d", 2, None), _change(0, 5, None, 2, None), _change(0, 6, "c", 3, 30),
    _change(0, 7, "d", 3, None), _change(0, 8, "c", 3, 31),
]


def _apply_in_batches(spark, batches):
    current = None
    for batch in batches:
        records = spark.createDataFrame(batch, TOPIC_RECORD_SCHEMA)
        current = cdc.apply_changes(current, cdc.decode_changes(records)).cache()
    return {r.stat_id: r.flight_count for r in cdc.current_rows(current).collect()}


def test_change_trace_any_split_and_replay(spark):
    want = {1: 11, 3: 31}
    assert _apply_in_batches(spark, [TRACE]) == want
    for cut in range(1, len(TRACE)):
        assert _apply_in_batches(spark, [TRACE[:cut], TRACE[cut:]]) == want
        assert _apply_in_batches(spark, [TRACE[:cut], TRACE[cut:], TRACE[cut:]]) == want
        assert _apply_in_batches(spark, [TRACE[:cut], TRACE[cut:], TRACE[:cut]]) == want


def test_sync_copy_matches_sql(spark, sf01, tmp_path):
    assert_same(changes.sync_statistics_copy(spark, sf01), sf01, changes.SYNC_COPY_SQL)
    decoded = changes._changes(spark, sf01).withColumn("batch_day", F.to_date("timestamp"))
    last = decoded.agg(F.max("batch_day")).first()[0]
    changes.sync_copy(spark, decoded, "batch_day", str(tmp_path / "copy"))
    replayed = changes.sync_copy(spark, decoded.where(F.col("batch_day") == last), "batch_day", str(tmp_path / "copy"))
    assert_same(replayed, sf01, changes.SYNC_COPY_SQL)
    assert_same(changes.change_counts_by_op(spark, sf01), sf01, changes.CHANGE_COUNTS_SQL)


def test_sync_copy_rewrites_only_touched_buckets(spark, tmp_path):
    import glob

    # Made-up changes: many keys on the first day, one of them again on the second.
    rows = [(0, i, k, day, op) for i, (k, day, op) in enumerate([(k, 1, "c") for k in range(200)] + [(7, 2, "d")])]
    records = spark.createDataFrame(
        [("t", p, o, f'{{"stat_id": {k}}}'.encode(), f'{{"op": "{op}", "after": {{"stat_id": {k}, "flight_count": {o}}}}}'.encode(), day)
         for p, o, k, day, op in rows],
        "topic string, partition int, offset long, key binary, value binary, day int").withColumn("timestamp", F.current_timestamp())
    decoded = cdc.decode_changes(records).withColumn("day", F.when(F.col("offset") < 200, 1).otherwise(2))
    copy = changes.sync_copy(spark, decoded, "day", str(tmp_path), buckets=8)
    assert {r.stat_id for r in copy.collect()} == set(range(200)) - {7}
    assert sorted(len(glob.glob(f"{folder}/bucket=*")) for folder in glob.glob(f"{tmp_path}/rows/*")) == [1, 8]


def test_later_calls_continue_the_copy(spark, sf01, tmp_path):
    decoded = changes._changes(spark, sf01).withColumn("batch_day", F.to_date("timestamp"))
    half = F.col("stat_id") % 2 == 0
    changes.sync_copy(spark, decoded.where(half), "batch_day", str(tmp_path), buckets=3)
    both = changes.sync_copy(spark, decoded.where(~half), "batch_day", str(tmp_path), buckets=5)
    assert_same(both, sf01, changes.SYNC_COPY_SQL)
    assert_same(changes.sync_copy(spark, decoded.where(half), "batch_day", str(tmp_path)), sf01, changes.SYNC_COPY_SQL)


def test_hourly_sync_reports_what_each_run_changed(spark, sf01):
    copy, want = {}, {}
    records = [r for r in spark.read.parquet(f"{sf01}/change_events.parquet").collect()]
    for hour in sorted({r.timestamp.replace(minute=0, second=0, microsecond=0) for r in records}):
        own = [r for r in records if r.timestamp.replace(minute=0, second=0, microsecond=0) == hour]
        before = dict(copy)
        for r in sorted(own, key=lambda r: r.offset):
            if r.value is not None:
                change, key = json.loads(r.value), json.loads(r.key)["stat_id"]
                copy.pop(key, None)
                if change["op"] != "d":
                    copy[key] = change["after"]
        want[hour] = (len(own), len(copy.keys() - before.keys()), sum(before[k] != copy[k] for k in copy.keys() & before.keys()),
                      len(before.keys() - copy.keys()), len(copy))
    assert {r.hour: tuple(r[1:]) for r in changes.sync_statistics_hourly(spark, sf01).collect()} == want


@pytest.mark.parametrize("offsets", [5, 100_000])
def test_versions_equal_brute_force(spark, sf01, offsets):
    records = spark.read.parquet(f"{sf01}/change_events.parquet")
    hot = spark.createDataFrame(TRACE + [_change(0, 10 + i, "u", 9_999_999, i // 2) for i in range(300)], TOPIC_RECORD_SCHEMA)
    records = records.unionByName(hot)
    seen, changed = set(), {}
    for r in sorted((r for r in records.collect() if r.value is not None), key=lambda r: r.offset):
        if (r.key, bytes(r.value)) not in seen:
            changed.setdefault(json.loads(r.key)["stat_id"], []).append(json.loads(r.value))
            seen.add((r.key, bytes(r.value)))
    want = set()
    for key, own in changed.items():
        number = 0
        for change, following in zip(own, own[1:] + [None]):
            if change["op"] != "d":
                number += 1
                want.add((key, number, change["after"]["flight_count"], change["after"]["avg_velocity"], change["source"]["ts_ms"],
                          following and following["source"]["ts_ms"]))
    got = cdc.versions(records, offsets).select("stat_id", "version", "flight_count", "avg_velocity", F.unix_millis("valid_from"),
                                                F.unix_millis("valid_to")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_queries_with_their_own_checkpoints_keep_each_others_rows(spark, sf01, tmp_path):
    records = spark.read.parquet(f"{sf01}/state_messages.parquet")
    found = set()
    for part in (0, 1):  # two halves of the topic, one query each
        records.where(F.col("offset") % 2 == part).write.parquet(str(tmp_path / f"half{part}"))
        half = jobs.narrow_stream(landed_stream(spark, str(tmp_path / f"half{part}"))).select("icao24", "event_time")
        streams._drain(jobs.run_updates(half, jobs.StreamRun(str(tmp_path / f"ck{part}"), str(tmp_path / "out")), mode="append"))
        found.add(jobs.emitted_rows(spark, str(tmp_path / "out"), half.schema).count())
    assert max(found) == messages.json_object_messages(spark, sf01).count() > min(found) > 0


def test_stream_window_stats_equal_batch(spark, sf01):
    narrow = messages.narrow_state_messages(spark, sf01)
    batch = narrow.groupBy(F.window("event_time", "5 minutes").alias("w"), "origin_country").agg(
        F.count(F.lit(1)).alias("n"), F.avg("velocity").alias("v"))
    want = {(r.w.start, r.origin_country): (r.n, r.v) for r in batch.collect()}
    got = {(r.window_start, r.origin_country): (r.flight_count, r.avg_velocity)
           for r in streams.stream_window_country_stats(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for k, (n, v) in want.items():
        assert got[k][0] == n and got[k][1] == (v if v is None else pytest.approx(v))


def test_ingest_equals_new_keys_and_second_run_appends_nothing(spark, sf01, tmp_path):
    expected = {(r.icao24, r.time_position) for r in messages.new_states_not_stored(spark, sf01).collect()}
    tables = jobs.IngestTables(stored=[f"{sf01}/flights_raw.parquet"], appended=str(tmp_path / "appended"),
                               classified=str(tmp_path / "classified"))
    source = f"{sf01}/state_messages.parquet*"
    first = jobs.StreamRun(checkpoint=str(tmp_path / "ck1"), output=tables.appended)
    query = jobs.start_ingest(landed_stream(spark, source), tables, first)
    streams._drain(query)
    rows = jobs.appended_rows(spark, tables)
    assert {(r.icao24, r.time_position) for r in rows.collect()} == expected
    assert rows.select("ingestion_time").distinct().count() == 1
    # Replaying batch 0 by hand rewrites the same partition.
    batch = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(source)
    jobs.ingest_batch(batch, 0, tables, query.id)
    assert jobs.appended_rows(spark, tables).count() == len(expected)
    # A second run with a fresh checkpoint finds every key stored.
    second = jobs.StreamRun(checkpoint=str(tmp_path / "ck2"), output=tables.appended)
    streams._drain(jobs.start_ingest(landed_stream(spark, source), tables, second))
    assert jobs.appended_rows(spark, tables).count() == len(expected)
    quarantined = jobs.read_quarantine(spark, tables).groupBy("run_id").count().collect()
    assert [r["count"] for r in quarantined] == [messages.ingest_rejects(spark, sf01).count()] * 2


def test_runs_with_their_own_checkpoints_keep_each_others_rows(spark, sf01, tmp_path):
    ingest = jobs.IngestTables(stored=[f"{sf01}/flights_raw.parquet"], appended=str(tmp_path / "appended"),
                               classified=str(tmp_path / "classified"))
    tables = jobs.FanOutTables(analytics=str(tmp_path / "analytics"), by_date=str(tmp_path / "by_date"), ingest=ingest)
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{sf01}/state_messages.parquet")
    for part in (0, 1):
        records.where(F.col("offset") % 2 == part).coalesce(1).write.parquet(str(tmp_path / f"landed{part}"))
        run = jobs.StreamRun(checkpoint=str(tmp_path / f"ck{part}"), output=tables.analytics)
        streams._drain(jobs.start_fan_out(landed_stream(spark, str(tmp_path / f"landed{part}")), tables, run))
    key = ["icao24", "time_position"]
    stored = sorted(map(tuple, jobs.appended_rows(spark, ingest).select(*key).collect()))
    assert stored == sorted(map(tuple, messages.new_states_not_stored(spark, sf01).select(*key).collect()))
    clean = sorted(map(tuple, messages.dedupe_state_messages(spark, sf01).select(*key).collect()))
    analytics = jobs.analytics_rows(spark, tables)
    assert sorted(map(tuple, analytics.select(*key).collect())) == clean
    by_date = spark.read.parquet(tables.by_date).select(*HISTORY_SCHEMA.names)
    assert sorted(by_date.collect(), key=str) == sorted(analytics.collect(), key=str)
    assert jobs.read_quarantine(spark, ingest).count() == messages.ingest_rejects(spark, sf01).count()


def test_key_scan_reads_only_the_days_of_a_batch(spark, tmp_path):
    # Made-up messages: one aircraft reports a position of 1970, the others of two days in 2026.
    def records(start, times):
        rows = [("t", 0, start + i, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), None,
                 json.dumps({"icao24": f"a{i}", "time_position": t}).encode()) for i, t in enumerate(times)]
        return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)

    tables = jobs.IngestTables(stored=[], appended=str(tmp_path / "appended"), classified=str(tmp_path / "classified"))
    jobs.ingest_batch(records(0, [5, 1780272000, 1780358400, -10**12]), 0, tables)
    _, days = jobs.classify_batch(records(9, [5, 1780358400, 10**15]), 1, tables, "batch")
    assert sorted(str(d[jobs.DAY]) for d in days) == ["1970-01-01", "2026-06-02", "2099-12-31"]
    earlier = jobs.earlier_rows(jobs.read_appended(spark, tables.appended, STORED_SCHEMA), days, "batch", 1)
    assert sorted(r.time_position for r in earlier.collect()) == [-10**12, 5, 1780358400]
    scan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "position_day" in scan.split("PartitionFilters: [")[1].split("]")[0]
    jobs.ingest_batch(records(9, [5, 1780358400, 10**15]), 1, tables)
    jobs.ingest_batch(records(20, []), 2, tables)
    assert jobs.appended_rows(spark, tables).count() == 6


def _land(spark, rows, path):
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    out = []
    for i, (country, second, velocity) in enumerate(rows):
        value = {"origin_country": country, "velocity": velocity, "fetch_time": second}
        out.append(("t", 0, i, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), None, json.dumps(value).encode()))
    spark.createDataFrame(out, schema).coalesce(1).write.mode("append").parquet(path)


def test_late_rows_are_dropped_after_the_watermark_moves(spark, tmp_path):
    # Made-up reports (country, epoch second, speed), one file per micro-batch.
    landed = str(tmp_path / "landed")
    _land(spark, [("A", 10, 100.0), ("A", 299, 200.0), ("B", 300, 50.0)], landed)
    _land(spark, [("A", 400, None)], landed)
    _land(spark, [("B", 420, 150.0)], landed)
    _land(spark, [("A", 20, 999.0), ("B", 310, 100.0)], landed)
    run = jobs.StreamRun(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "out"))
    trace = jobs.window_trace(landed_stream(spark, landed, max_files_per_trigger=1), run)
    emitted = {(r.batch_id, r.window_start.timestamp(), r.origin_country): (r.flight_count, r.avg_velocity)
               for r in trace.where(F.col("window_start").isNotNull()).collect()}
    assert emitted[(0, 0.0, "A")] == (2, 150.0)
    assert emitted[(3, 300.0, "B")] == (3, 100.0)
    assert (3, 0.0, "A") not in emitted
    dropped = {r.batch_id: r.dropped_late for r in trace.select("batch_id", "dropped_late").distinct().collect()}
    assert dropped[3] == 1


def test_stream_totals_dedupe_and_fan_out_equal_batch(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        narrow = messages.narrow_state_messages(spark, tables)
        batch = narrow.groupBy("origin_country").agg(
            F.count(F.lit(1)).alias("n"), F.max("velocity").alias("m"))
        want = {r.origin_country: (r.n, r.m) for r in batch.collect()}
        got = {r.origin_country: (r.total_flights, r.max_velocity)
               for r in streams.stream_country_totals(spark, tables).collect()}
        assert got == want

        keys = {(r.icao24, r.time_position) for r in messages.dedupe_state_messages(spark, tables).collect()}
        streamed = [(r.icao24, r.time_position) for r in streams.stream_dedupe_states(spark, tables).collect()]
        assert len(streamed) == len(set(streamed)) and set(streamed) == keys

        fanned = streams.stream_fan_out(spark, tables)
        assert {(r.icao24, r.time_position) for r in fanned.collect()} == keys
        assert dict(fanned.dtypes)["position_source"] == "int"


def test_streams_store_every_field(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        first = {key: row for key, (_, row) in B.first_arrivals(B.records(tables)).items()}
        analytics, stored = streams.stream_fan_out(spark, tables), streams.ingest_state_messages(spark, tables)
        assert analytics.count() == len(first)
        for row in analytics.collect() + stored.collect():
            want = first[row.icao24, row.time_position]
            got = {c: tuple(row[c]) if isinstance(row[c], list) else row[c] for c in STATE_COLUMNS}
            assert repr(got) == repr({c: want[c] for c in STATE_COLUMNS})


def test_recent_filter_reaches_the_scan(spark, sf01):
    from skyledger.plans import history

    plan = history.recent_states_last_hour(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetch_time," in plan


def test_console_stream_and_top10_report(spark, data_root, tmp_path):
    from skyledger.plans import history

    sf001 = f"{data_root}/sf0.001"
    query = jobs.start_window_stats_console(landed_stream(spark, f"{sf001}/state_messages.parquet*"),
                                            str(tmp_path / "ck"), processing_time="1 second")
    try:
        query.processAllAvailable()
        assert sum(p["numInputRows"] for p in query.recentProgress) > 0
        metrics = [m for p in query.recentProgress for name, m in (p.get("observedMetrics") or {}).items()
                   if name.startswith("parsed_records")]
        assert sum(m["records"] for m in metrics) == sum(p["numInputRows"] for p in query.recentProgress)
    finally:
        query.stop()
    report = history.country_top10_report(spark, f"{sf001}/state_history.parquet*")
    assert report.total_rows == spark.read.parquet(f"{sf001}/state_history.parquet").count()
    assert len(report.top) == 10 and report.top[0]["rank"] == 1


ROW_FIELDS = ["stat_id", "origin_country", "window_start", "flight_count", "avg_velocity", "max_velocity",
              "updated_at"]


def _image(obj):
    """A row image as a tuple, speeds as floats; None when absent."""
    if not isinstance(obj, dict):
        return None
    values = []
    for field in ROW_FIELDS:
        value = obj.get(field)
        if field in ("avg_velocity", "max_velocity") and value is not None:
            value = float(value)
        values.append(value)
    return tuple(values)


def test_decode_change_events_against_python(spark, data_root):
    import pyarrow.parquet as pq

    from oracle import normalize, rows_of_spark

    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        expected = []
        for r in pq.read_table(f"{tables}/change_events.parquet").to_pylist():
            if r["value"] is None:
                continue
            env = json.loads(r["value"])
            key = json.loads(r["key"])["stat_id"]
            source = env.get("source") or {}
            expected.append((r["topic"], r["partition"], r["offset"], key, env.get("op"), _image(env.get("before")),
                             _image(env.get("after")), env.get("ts_ms"), source.get("ts_ms")))
        from collections import Counter

        want = Counter(tuple(normalize(v) for v in row) for row in expected)
        got = rows_of_spark(changes.decode_change_events(spark, tables))
        assert got == want


def test_closed_windows_equal_batch_windows(spark, sf01):
    narrow = messages.narrow_state_messages(spark, sf01)
    batch = narrow.groupBy(F.window("event_time", "5 minutes").alias("w"), "origin_country").agg(
        F.count(F.lit(1)).alias("n"), F.avg("velocity").alias("v"))
    want = {(r.w.start, r.origin_country): (r.n, r.v) for r in batch.collect()}
    closed = streams.stream_window_stats_to_parquet(spark, sf01).collect()
    assert closed
    keys = [(r.window_start, r.origin_country) for r in closed]
    assert len(keys) == len(set(keys))
    for r in closed:
        n, v = want[(r.window_start, r.origin_country)]
        assert r.flight_count == n
        assert (v is None and r.avg_velocity is None) or abs(r.avg_velocity - v) < 1e-9


def test_topic_dedupe_pre_aggregates_before_the_shuffle(spark, sf01):
    plan = messages.dedupe_state_messages(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_live_map_keeps_markers_when_a_refresh_brings_none(spark, tmp_path):
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    ts = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    landed = str(tmp_path / "landed")
    # Made-up map messages: two positioned, then a batch with no usable position.
    first = [{"callsign": "AB1", "lat": 50.0, "lon": 8.0, "speed": 260.0, "alt": 1000.0},
             {"callsign": "", "lat": 51.0, "lon": 9.0, "speed": 2.5}]
    second = [{"callsign": "CD2", "lat": 0, "lon": 9.0}, {"callsign": "EF3"}]
    for i, batch in enumerate((first, second)):
        rows = [("map", 0, i * 10 + j, ts, None, json.dumps(m).encode()) for j, m in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)
    run = jobs.StreamRun(checkpoint=str(tmp_path / "ck"), output=str(tmp_path / "markers"))
    streams._drain(jobs.start_live_map(landed_stream(spark, landed, max_files_per_trigger=1), run.output, run))
    markers = {(r.latitude, r.speed_band, r.popup) for r in jobs.current_markers(spark, run.output).collect()}
    assert markers == {
        (50.0, "red", "<b>AB1</b><br>Speed: 260 m/s<br>Altitude: 1000 m"),
        (51.0, "blue", "<b></b><br>Speed: 2 m/s<br>Altitude: 0 m"),
    }


def test_ingest_restart_from_checkpoint_equals_one_run(spark, sf01, tmp_path):
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{sf01}/state_messages.parquet")
    middle = records.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    early = records.where(F.unix_micros("timestamp") <= middle)
    late = records.where(F.unix_micros("timestamp") > middle)

    def tables(name):
        return jobs.IngestTables(stored=[f"{sf01}/flights_raw.parquet"], appended=str(tmp_path / name / "appended"),
                                 classified=str(tmp_path / name / "classified"))

    def keys(t):
        return sorted((r.icao24, r.time_position) for r in jobs.appended_rows(spark, t).collect())

    # Interrupted: the first half lands, the job stops, the second half lands, the job restarts.
    landed = str(tmp_path / "landed")
    early.coalesce(1).write.mode("append").parquet(landed)
    stopped = tables("stopped")
    run = jobs.StreamRun(checkpoint=str(tmp_path / "stopped" / "ck"), output=stopped.appended)
    streams._drain(jobs.start_ingest(landed_stream(spark, landed, max_files_per_trigger=1), stopped, run))
    late.coalesce(1).write.mode("append").parquet(landed)
    streams._drain(jobs.start_ingest(landed_stream(spark, landed, max_files_per_trigger=1), stopped, run))

    whole = tables("whole")
    run_whole = jobs.StreamRun(checkpoint=str(tmp_path / "whole" / "ck"), output=whole.appended)
    streams._drain(jobs.start_ingest(landed_stream(spark, landed, max_files_per_trigger=1), whole, run_whole))

    assert keys(stopped) == keys(whole)
    assert len(keys(stopped)) == len(set(keys(stopped)))


def test_fan_out_on_a_timed_trigger(spark, sf01, tmp_path):
    base = tmp_path / "live"
    tables = jobs.FanOutTables(
        analytics=str(base / "analytics"), by_date=str(base / "by_date"),
        ingest=jobs.IngestTables(stored=[f"{sf01}/flights_raw.parquet"], appended=str(base / "appended"),
                                 classified=str(base / "classified")))
    run = jobs.StreamRun.live(str(base / "ck"), tables.analytics, interval="1 second")
    query = jobs.start_fan_out(landed_stream(spark, f"{sf01}/state_messages.parquet*"), tables, run)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    keys = {(r.icao24, r.time_position) for r in messages.dedupe_state_messages(spark, sf01).collect()}
    analytics = spark.read.parquet(tables.analytics)
    assert {(r.icao24, r.time_position) for r in analytics.collect()} == keys
    by_date = spark.read.parquet(tables.by_date)
    assert by_date.count() == analytics.count()
    assert by_date.where(F.col("date") != F.to_date("fetch_time")).count() == 0
