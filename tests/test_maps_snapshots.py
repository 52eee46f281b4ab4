"""Map and snapshot jobs against brute-force Python versions of the same rules."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute_other as B
from oracle import normalize, rows_of_spark
from skyledger.operators import snapshots as S
from skyledger.plans import maps, snapshots


def _counter(rows):
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def _assert_equal(df, expected):
    got, want = rows_of_spark(df), _counter(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _read(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_markers(spark, tables):
    recs = _read(tables, "map_messages")
    pos = list(B.positioned(recs))
    _assert_equal(
        maps.positioned_map_messages(spark, tables),
        [(r["topic"], r["partition"], r["offset"], m["callsign"], m["latitude"], m["longitude"], m["velocity"],
          m["baro_altitude"]) for r, m in pos],
    )
    _assert_equal(
        maps.map_markers(spark, tables),
        [(r["topic"], r["partition"], r["offset"], m["latitude"], m["longitude"], B.band(m["velocity"]), B.popup(m))
         for r, m in pos],
    )
    counts = Counter(B.band(m["velocity"]) for _, m in pos)
    _assert_equal(maps.map_speed_band_counts(spark, tables), list(counts.items()))


def test_snapshot_outcomes_and_states(spark, tables):
    snaps = _read(tables, "snapshots")
    resp = list(B.responses(snaps))
    _assert_equal(snapshots.snapshot_outcomes(spark, tables), list(Counter(o for _, o, _, _ in resp).items()))
    rows, heads, counts = [], [], []
    for s, outcome, t, states in resp:
        if outcome not in ("ok", "empty"):
            continue
        n = n_box = 0
        for pos, e in enumerate(states):
            if e is None or e == []:
                continue
            row = B.entry_row(e)
            n += 1
            n_box += B.in_box(row, 35, 70, -10, 40)
            rows.append((s["snapshot_id"], pos, *[row[f] for f, _ in B.FIELDS], B.epoch_ts(t)))
            if pos < 101:
                heads.append((s["snapshot_id"], pos, row["icao24"]))
        counts.append((s["snapshot_id"], B.epoch_ts(t), n, n_box))
    _assert_equal(snapshots.explode_snapshot_states(spark, tables), rows)
    _assert_equal(snapshots.snapshot_head_states(spark, tables), heads)
    _assert_equal(snapshots.states_per_snapshot(spark, tables), counts)


def test_published_messages(spark, tables):
    expected = []
    for s, outcome, t, states in B.responses(_read(tables, "snapshots")):
        if outcome not in ("ok", "empty"):
            continue
        kept = [(p, B.entry_row(e)) for p, e in enumerate(states) if e is not None and e != []]
        kept = [(p, r) for p, r in kept if B.in_box(r, 35, 70, -10, 40)][:101]
        expected += [(s["snapshot_id"], p, B.message(r, t)) for p, r in kept]
    got = [(r.snapshot_id, r.pos, json.dumps(json.loads(r.value), sort_keys=True))
           for r in snapshots.publish_snapshot_states(spark, tables).collect()]
    assert Counter(got) == Counter(expected)


def test_csv_export_round_trip(spark, tables):
    seen, expected = set(), []
    for s, outcome, t, states in B.responses(_read(tables, "snapshots")):
        if outcome not in ("ok", "empty") or (t, s["body"]) in seen:
            continue
        seen.add((t, s["body"]))
        for p, e in enumerate(states):
            if e is None or e == []:
                continue
            r = B.entry_row(e)
            if not B.in_box(r, 35, 60, -10, 30):
                continue
            vals = []
            for f, _ in B.FIELDS:
                v = r[f]
                if f == "sensors":
                    v = None if v is None else json.dumps(list(v), separators=(",", ":"))
                elif isinstance(v, str) and v == "":
                    v = None
                vals.append(v)
            expected.append((t, p, *vals, B.epoch_ts(t)))
    _assert_equal(snapshots.export_snapshot_csv(spark, tables), expected)


def test_each_response_time_has_one_csv_file(spark, tables, tmp_path):
    import glob
    import os

    out = str(tmp_path / "csv")
    # A made-up response whose only state lies outside the box.
    far = '{"time": 1780000000, "states": [["abc123", null, "X", 1, 1, 170.0, -40.0]]}'
    landed = spark.read.parquet(f"{tables}/snapshots.parquet")
    row = spark.createDataFrame([(-1, None, 200, far)], landed.schema)
    responses = S.parse_responses(landed.unionByName(row))
    snapshots.export_csv(responses, out)
    folders = glob.glob(f"{out}/fetch_epoch=*")
    times = {r[0] for r in S.usable(responses).select(S.EPOCH).distinct().collect()}
    assert {int(f.rsplit("=", 1)[1]) for f in folders} == times and 1780000000 in times
    for folder in folders:
        data = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
        assert len(data) == 1
        with open(os.path.join(folder, data[0]), encoding="utf-8") as fh:
            assert fh.readline().startswith("pos,icao24,callsign")
