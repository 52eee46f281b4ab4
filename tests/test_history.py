"""Archive and stored-table jobs against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from skyledger.operators import rollup
from skyledger.operators.ranking import number_rows
from skyledger.plans import history as H
from skyledger.plans import snapshots as N
from skyledger.plans import stored as S

CASES = [
    (H.history_country_top10, H.COUNTRY_TOP10_SQL),
    (H.history_row_count, H.ROW_COUNT_SQL),
    (H.history_country_stats, H.COUNTRY_STATS_SQL),
    (H.ranked_country_stats, H.RANKED_COUNTRY_STATS_SQL),
    (H.recent_country_stats, H.RECENT_COUNTRY_STATS_SQL),
    (H.recent_states_last_hour, H.RECENT_STATES_SQL),
    (H.states_in_wide_box, H.WIDE_BOX_SQL),
    (H.states_in_narrow_box, H.NARROW_BOX_SQL),
    (H.history_window_country_stats, H.WINDOW_COUNTRY_STATS_SQL),
    (H.history_dedupe_states, H.DEDUPE_STATES_SQL),
    (H.country_stats_rollup, H.ROLLUP_SQL),
    (H.archive_states_by_date, H.ARCHIVE_BY_DATE_SQL),
    (H.stale_position_reports, H.STALE_POSITIONS_SQL),
    (H.aircraft_track_gaps, H.TRACK_GAPS_SQL),
    (N.duplicate_landings, N.DUPLICATE_LANDINGS_SQL),
    (H.country_hour_traffic, H.COUNTRY_HOUR_TRAFFIC_SQL),
    (H.emergency_squawks, H.EMERGENCY_SQUAWKS_SQL),
    (H.callsign_changes, H.CALLSIGN_CHANGES_SQL),
    (S.stored_states_between, S.STORED_BETWEEN_SQL),
    (S.stored_country_stats, S.STORED_COUNTRY_STATS_SQL),
    (S.batch_process_stored_range, S.STORED_RANGE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), tables, sql)


def test_number_rows_matches_window(spark):
    df = spark.createDataFrame(
        [(i % 7, f"c{i}" if i % 5 else None) for i in range(200)], "n int, name string"
    ).dropDuplicates(["name"])
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]
    ours = number_rows(df, order, partitions=5).select("rank", "n", "name")
    from pyspark.sql import Window

    theirs = df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "n", "name")
    assert sorted(ours.collect()) == sorted(theirs.collect())


def test_rollup_batches_replay_and_split(spark, sf01, tmp_path):
    history = spark.read.parquet(f"{sf01}/state_history.parquet")
    whole = rollup.merge_partials(rollup.batch_partials(history.withColumn("batch_id", F.lit(0))))
    path = str(tmp_path / "partials")
    hourly = history.withColumn("batch_id", F.floor(F.unix_seconds("fetch_time") / 3600).cast("long"))
    rollup.apply_batches(hourly, path)
    # A retried batch replaces its own partials.
    rollup.apply_batches(hourly.where(F.col("batch_id") == hourly.agg(F.max("batch_id")).first()[0]), path)
    merged = rollup.read_rollup(spark, path)
    key = "origin_country"
    a = {r[key]: (r.total_flights, r.velocity_count, r.max_velocity) for r in merged.collect()}
    b = {r[key]: (r.total_flights, r.velocity_count, r.max_velocity) for r in whole.collect()}
    assert a == b


def test_boxes_push_filters_to_scan(spark, sf01):
    plan = H.states_in_wide_box(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude,35.0)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_track_gaps_cross_hour_buckets(spark):
    from skyledger.operators import tracks

    # Made-up positions: a hot aircraft reporting every second, then a gap across hours.
    rows = [("hot", t) for t in range(0, 5000)] + [("hot", 9000), ("hot", 9001), ("b", 10), ("b", 4000)]
    positions = spark.createDataFrame(rows, "icao24 string, time_position long")
    gaps = {(r.icao24, r.gap_start, r.gap_end) for r in tracks.position_gaps(positions, 600, 3600).collect()}
    assert gaps == {("hot", 4999, 9000), ("b", 10, 4000)}


def test_duplicate_landings_found_at_larger_scale(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = N.duplicate_landings(spark, tables)
    assert found.count() > 0
    assert_same(found, tables, N.DUPLICATE_LANDINGS_SQL)


def test_encode_stored_states_round_trip(spark, data_root):
    import json
    import math

    import pyarrow.parquet as pq

    from skyledger.schemas import STATE_COLUMNS

    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        stored = pq.read_table(f"{tables}/flights_raw.parquet").to_pylist()
        want = {}
        for row in stored:
            want.setdefault((row["icao24"], row["time_position"]), []).append(
                {c: row[c] for c in STATE_COLUMNS})
        for r in S.encode_stored_states(spark, tables).collect():
            doc = json.loads(r.value)
            assert set(doc) == set(STATE_COLUMNS)
            candidates = want[(r.icao24, r.time_position)]
            assert any(all(doc[c] == v or (isinstance(v, float) and math.isclose(doc[c], v))
                           for c, v in cand.items()) for cand in candidates)


def test_stored_ingest_lag(spark, sf01):
    from oracle import duck

    got = {r.day: r for r in S.stored_ingest_lag(spark, sf01).collect()}
    con = duck(sf01)
    want = con.execute(
        "SELECT CAST(timezone('UTC', ingestion_time) AS DATE) AS day, count(*),"
        " max(epoch(ingestion_time) - time_position), min(epoch(ingestion_time) - time_position)"
        " FROM flights_raw GROUP BY 1").fetchall()
    assert set(got) == {w[0] for w in want}
    for day, rows, most, least in want:
        assert got[day].rows == rows
        assert abs(got[day].max_lag_seconds - most) < 1e-3
        assert least - 1e-3 <= got[day].p95_lag_seconds <= most + 1e-3



def test_emergency_squawks_found_at_larger_scale(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = H.emergency_squawks(spark, tables)
    assert found.count() > 0
    assert_same(found, tables, H.EMERGENCY_SQUAWKS_SQL)


def test_callsign_changes_found_in_odd_rows(spark, data_root):
    assert H.callsign_changes(spark, f"{data_root}/odd").count() > 0


def test_callsign_change_back_to_an_earlier_one_counts(spark, tmp_path):
    # Made-up reports of one aircraft, its callsigns padded in several ways.
    rows = [("a1", c, t) for t, c in enumerate(["AB1 ", "AB1", "\tCD2\n", " ", None, "AB1", "AB1"])]
    reports = spark.createDataFrame(rows, "icao24 string, callsign string, t long")
    reports.select("icao24", "callsign", F.timestamp_seconds(F.col("t") + 1780000000).alias("fetch_time")).write.parquet(
        f"{tmp_path}/state_history.parquet")
    found = H.callsign_changes(spark, str(tmp_path)).orderBy("changed_at").collect()
    assert [(r.previous_callsign, r.callsign) for r in found] == [("AB1", "CD2"), ("CD2", "AB1")]


def test_rollup_keeps_an_hour_that_arrives_in_two_parts(spark, tmp_path):
    # Made-up rows, all of one hour; the second part arrives after the first was counted.
    archive, partials, checkpoint = (f"{tmp_path}/{x}" for x in ("archive", "partials", "checkpoint"))
    rows = spark.createDataFrame([("A", 100.0), ("B", None)], "origin_country string, velocity double")
    for part in range(2):
        rows.write.mode("append").parquet(archive)
        arrivals = spark.readStream.schema(rows.schema).parquet(archive)
        rollup.start_rollup(arrivals, partials, checkpoint).awaitTermination()
        got = {r.origin_country: r.total_flights for r in rollup.read_rollup(spark, partials).collect()}
        assert got == {"A": part + 1, "B": part + 1}


def test_rollup_equals_whole_for_any_split(spark, tmp_path_factory):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up archive rows: a country (or none) and a speed (or none, or NaN).
    rows = [(c, v) for c in ("A", "B", None) for v in (100.0, 200.0, None, float("nan"), 50.25)]
    base = spark.createDataFrame(rows, "origin_country string, velocity double")
    whole = {r.origin_country: (r.total_flights, r.velocity_count, r.velocity_sum, r.max_velocity)
             for r in rollup.merge_partials(rollup.batch_partials(base.withColumn("batch_id", F.lit(0)))).collect()}

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.integers(0, 3), min_size=len(rows), max_size=len(rows)), st.integers(0, 3))
    def check(assignment, replayed):
        path = str(tmp_path_factory.mktemp("partials"))
        split = spark.createDataFrame([(c, v, b) for (c, v), b in zip(rows, assignment)],
                                      "origin_country string, velocity double, batch_id long")
        rollup.apply_batches(split, path)
        rollup.apply_batches(split.where(F.col("batch_id") == replayed), path)
        merged = {r.origin_country: (r.total_flights, r.velocity_count, r.velocity_sum, r.max_velocity)
                  for r in rollup.read_rollup(spark, path).collect()}
        assert merged == whole

    check()


def test_archive_folders_hold_only_their_date(spark, sf01, tmp_path):
    import glob
    import os

    path = str(tmp_path / "archive")
    written = H.archive_by_date(spark.read.parquet(f"{sf01}/state_history.parquet"), path)
    folders = glob.glob(f"{path}/date=*")
    assert len(folders) == written.select("date").distinct().count()
    for folder in folders:
        day = os.path.basename(folder).split("=", 1)[1]
        rows = spark.read.parquet(folder)
        assert rows.where(F.date_format(F.col("fetch_time"), "yyyy-MM-dd") != day).count() == 0
