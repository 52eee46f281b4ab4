"""Flights, airfields, routes and close approaches against brute force, on made-up and on archived rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import brute_traffic as brute
from skyledger.operators import airfields, approaches, flights, geo
from skyledger.sources.tables import read_history

SCHEMA = ("icao24 string, time_position long, latitude double, longitude double, baro_altitude double, on_ground boolean, "
          "fetch_time timestamp")
DAY = 1_780_272_000


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up reports: a busy corner of the sky, both poles, the 180th meridian, one aircraft that reports all day."""
    rng = random.Random(4)
    rows = []

    def add(icao, t, lat, lon, alt=9000.0, ground=False, copies=1):
        for _ in range(copies):
            fetched = dt.datetime.fromtimestamp((t or DAY) + rng.randint(0, 9), dt.timezone.utc).replace(tzinfo=None)
            rows.append((icao, t, lat, lon, alt, ground, fetched))

    for i in range(300):
        add(f"b{i % 40:02}", DAY + rng.randint(0, 4000), 50 + rng.random(), 8 + rng.random(), rng.choice([3000.0, 6000.0, 9100.0]), copies=1 + i % 2)
        add(f"p{i % 9}", DAY + 60 * i, 89.9 - rng.random() / 5, rng.uniform(-180, 180), 9000.0 if i % 5 else None)
        add(f"m{i % 9}", DAY + 90 * i, -17.5 + rng.random() / 5, rng.choice([179.9, -179.9, 180.0, -180.0]) + 0.0)
        add(f"g{i % 20:02}", DAY + 200 * i, 52.0 + rng.randint(0, 200) / 1000, 13 + rng.randint(0, 3) / 40, None, True)
        add("g77", DAY + 5 * i, rng.choice([10.0, 10.01, 10.03]), rng.choice([179.999, -179.995]), None, True)
    for t in range(0, 80_000, 20):
        add("busy", DAY + t + (2000 if t > 40_000 else 0), 40 + t / 10_000, 20.0, 5000.0, t % 3000 == 0)
    add("zero", DAY, 0.0, 10.0)
    add("none", None, 50.0, 8.0)
    add("one", DAY + 600, 50.5, 8.5)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module", params=["made up", "archive"])
def archive(request, spark, sf01, made_up):
    df = made_up if request.param == "made up" else read_history(spark, sf01)
    return df, df.collect()


def test_flights(archive):
    df, rows = archive
    got = {(r.icao24, brute.epoch(r.start_time)): (brute.epoch(r.end_time), *r[3:]) for r in flights.flights(df).collect()}
    assert brute.same(got, brute.flights(rows))


def test_playback(archive):
    df, rows = archive
    got = {(r.icao24, brute.epoch(r.frame_time)): tuple(r[2:]) for r in flights.playback(df, 600).collect()}
    assert brute.same(got, brute.playback(rows, 600))


def test_busiest_moments(archive):
    df, rows = archive
    got = {brute.epoch(r.hour): (r.flights, r.peak, brute.epoch(r.peak_time), r.mean_flights)
           for r in flights.busiest_moments(flights.flights(df)).collect()}
    assert brute.same(got, brute.peaks(rows))


@pytest.mark.parametrize("cell_rows", [7, 2_000])
def test_close_approaches(archive, monkeypatch, cell_rows):
    df, rows = archive
    monkeypatch.setattr(geo.near_pairs, "__defaults__", (cell_rows,))  # 7: most cells are split
    got = {(r.icao24_a, r.icao24_b): (r.approaches, r.min_distance_km, brute.epoch(r.first_time))
           for r in approaches.close_approaches(df, 50, 3000).collect()}
    want = brute.close_approaches(rows, 50, 3000)
    assert brute.same(got, want) and want


def test_few_copies_of_each_position_are_compared(made_up):
    points = approaches.airborne_positions(made_up)
    values = [*geo.axes(points.latitude, points.longitude), points.time_position, points.baro_altitude]
    reach = [50.0, 50.0, 50.0, 60, 3000.0]
    copies = geo.looks(points, values, reach, [geo.CELL_SIDE * r for r in reach])
    assert copies.where("inside").count() == points.count() <= copies.count() <= 4 * points.count()


def test_growing_tables_stay_off_the_driver(made_up, monkeypatch):
    plans, write = {}, airfields.written
    monkeypatch.setattr(airfields, "written", lambda df, job: plans.setdefault(job, []).append(df) or write(df, job))
    places = airfields.airfield_places(airfields.ground_reports(made_up))
    found = [airfields.airfields(made_up), airfields.routes(flights.flights(made_up), places)]
    # Near cells are found with a broadcast of the few dense ones.
    found += [df for job, written in plans.items() if job != "near-cells" for df in written]
    assert plans["links"] and not any("BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString() for df in found)


def test_airfields_and_routes(archive):
    df, rows = archive
    got = {(r.latitude, r.longitude): tuple(r[2:]) for r in airfields.airfields(df).collect()}
    assert got == brute.airfields(rows)
    places = airfields.airfield_places(airfields.ground_reports(df))
    got = {tuple(r[:4]): tuple(r[4:]) for r in airfields.routes(flights.flights(df), places).collect()}
    assert brute.same(got, brute.routes(rows))


def test_nothing_from_an_empty_archive(made_up):
    none = made_up.limit(0)
    found = [flights.flights(none), flights.playback(none, 600), flights.busiest_moments(flights.flights(none)),
             approaches.close_approaches(none, 50, 3000), airfields.airfields(none)]
    assert [f.count() for f in found] == [0] * len(found)
