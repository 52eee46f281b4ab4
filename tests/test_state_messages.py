"""State-topic jobs against brute-force Python versions of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

import brute_states as B
from oracle import normalize, rows_of_spark
from skyledger.plans import messages as P


def _counter(rows):
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def _assert_equal(df, expected_rows):
    got, want = rows_of_spark(df), _counter(expected_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def recs(tables):
    return B.records(tables)


def test_validate_reasons(spark, tables, recs):
    expected = [(r["topic"], r["partition"], r["offset"], B.reason_and_row(r)[0]) for r in recs]
    _assert_equal(P.validate_state_rows(spark, tables), expected)


def test_rejects_cover_input_once(spark, tables, recs):
    rejects = P.ingest_rejects(spark, tables)
    expected = []
    for r in recs:
        reason, _ = B.reason_and_row(r)
        if reason is not None:
            text = r["value"].decode("utf-8") if r["value"] is not None else None
            expected.append((r["topic"], r["partition"], r["offset"], r["timestamp"], text, reason))
    _assert_equal(rejects, expected)
    counts = {row["reason"]: row["records"] for row in P.rejects_by_reason(spark, tables).collect()}
    assert sum(counts.values()) == len(recs)
    assert counts.get(None, 0) + len(expected) == len(recs)


def test_json_objects(spark, tables, recs):
    expected = []
    for r in recs:
        ok, doc = B.strict_json(r["value"])
        if ok and isinstance(doc, dict):
            expected.append((r["topic"], r["partition"], r["offset"]))
    _assert_equal(P.json_object_messages(spark, tables), expected)


def _objects(recs):
    for r in recs:
        ok, doc = B.strict_json(r["value"])
        if ok and isinstance(doc, dict):
            yield r, doc


def test_decode(spark, tables, recs):
    expected = []
    for r, doc in _objects(recs):
        d = B.decode(doc)
        expected.append((r["topic"], r["partition"], r["offset"], *[d[n] for n, _ in B.FIELDS]))
    _assert_equal(P.decode_state_messages(spark, tables), expected)


def test_coerce(spark, tables, recs):
    expected = []
    for r, doc in _objects(recs):
        vals, bad = [], False
        for m in B.MEASURES:
            v, b = B.coerce(doc.get(m, B._MISSING))
            vals.append(v)
            bad = bad or b
        expected.append((r["topic"], r["partition"], r["offset"], *vals, bad))
    _assert_equal(P.coerce_state_numerics(spark, tables), expected)


def test_callsigns_and_labels(spark, tables, recs):
    calls = [(r["topic"], r["partition"], r["offset"], B.clean_callsign(d.get("callsign"))) for r, d in _objects(recs)]
    _assert_equal(P.clean_callsigns(spark, tables), calls)
    labels = [(r["topic"], r["partition"], r["offset"], B.label(d)) for r, d in _objects(recs)]
    _assert_equal(P.display_labels(spark, tables), labels)


def test_narrow(spark, tables, recs):
    expected = []
    for r, d in _objects(recs):
        expected.append((r["topic"], r["partition"], r["offset"], B.typed(d.get("icao24"), "str"),
                         B.typed(d.get("origin_country"), "str"), B.typed(d.get("velocity"), "float"),
                         B.event_time(d, r["timestamp"])))
    _assert_equal(P.narrow_state_messages(spark, tables), expected)


def test_dedupe_and_new_keys(spark, tables, recs):
    first = B.first_arrivals(recs)
    expected = [(k[0], k[1], rec["partition"], rec["offset"]) for k, (rec, _) in first.items()]
    dedupe = P.dedupe_state_messages(spark, tables)
    _assert_equal(dedupe, expected)
    stored = {(r["icao24"], r["time_position"]) for r in B.records(tables, "flights_raw")}
    fresh = [row for row in expected if (row[0], row[1]) not in stored]
    _assert_equal(P.new_states_not_stored(spark, tables), fresh)


def test_rejects_by_hour(spark, tables, recs):
    import datetime as dt

    reasons = ["malformed", "not_object", "bad_number", "null_key", "too_long", "out_of_range"]
    hours: dict = {}
    for r in recs:
        ts = r["timestamp"]
        hour = ts.replace(minute=0, second=0, microsecond=0).astimezone(dt.timezone.utc)
        reason = B.reason_and_row(r)[0]
        row = hours.setdefault(hour, {"records": 0, "rejected": 0, **{x: 0 for x in reasons}})
        row["records"] += 1
        if reason is not None:
            row["rejected"] += 1
            row[reason] += 1
    expected = [(h, v["records"], v["rejected"], *[v[x] for x in reasons]) for h, v in hours.items()]
    _assert_equal(P.rejects_by_hour(spark, tables), expected)


def test_publish_delays(spark, tables, recs):
    import datetime as dt

    hours: dict = {}
    for r in recs:
        ok, doc = B.strict_json(r["value"])
        if not ok or not isinstance(doc, dict) or not B.is_int(doc.get("fetch_time")):
            continue
        fetched = dt.datetime.fromtimestamp(doc["fetch_time"], tz=dt.timezone.utc)
        delay = (r["timestamp"] - fetched).total_seconds()
        hours.setdefault(fetched.replace(minute=0, second=0), []).append(delay)
    got = {r.hour.replace(tzinfo=dt.timezone.utc): r for r in P.publish_delays(spark, tables).collect()}
    assert set(got) == set(hours)
    for hour, delays in hours.items():
        row = got[hour]
        assert row.messages == len(delays)
        assert row.late == sum(d > 60 for d in delays)
        assert abs(row.max_delay_seconds - max(delays)) < 1e-6
        ordered = sorted(delays)
        assert ordered[0] <= row.p95_delay_seconds <= ordered[-1]


def test_json_lines_history(spark, tables, recs, tmp_path):
    from pyspark.sql import Observation

    from skyledger.plans.json_history import batch_process_json_history
    from skyledger.sources.files import read_json_history

    # Stand-in raw JSON files: each non-null record value as one line.
    lines = [r["value"].decode("utf-8") for r in recs if r["value"] is not None]
    path = tmp_path / "lines"
    path.mkdir()
    (path / "part-0.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    observation = Observation("lines")
    decoded = read_json_history(spark, str(path), observation)
    expected = []
    for text in lines:
        ok, doc = B.strict_json(text.encode("utf-8"))
        if ok and isinstance(doc, dict):
            d = B.decode(doc)
            expected.append(tuple(d[n] for n, _ in B.FIELDS))
    _assert_equal(decoded, expected)
    assert observation.get["dropped"] == len(lines) - len(expected)

    loaded = batch_process_json_history(spark, str(path), str(tmp_path / "out"))
    keys = [(r.icao24, r.time_position) for r in loaded.collect()]
    valid = {}
    for text in lines:
        reason, row = B.reason_and_row({"value": text.encode("utf-8")})
        if reason is None:
            key = (row["icao24"], row["time_position"])
            contact = row["last_contact"] if row["last_contact"] is not None else float("inf")
            valid[key] = min(valid.get(key, contact), contact)
    assert len(keys) == len(set(keys)) and set(keys) == set(valid)
    smallest = {(r.icao24, r.time_position): r.last_contact for r in loaded.collect()}
    assert all((smallest[k] if smallest[k] is not None else float("inf")) == v for k, v in valid.items())
