"""Column functions on small rows built here, edge cases included."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.functions.text import clean_callsign, display_label, marker_popup, speed_band
from skyledger.operators import messages as M
from skyledger.operators.stats import within_box
from skyledger.schemas import NARROW_BOX, WIDE_BOX


def _records(spark, values):
    rows = [("t", 0, i, None, None, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    return spark.createDataFrame(rows, schema)


def test_strict_json_objects(spark):
    # Made-up values: valid objects, scalars, arrays and broken text.
    values = ['{"a": 1}', "{}", " {\"a\": 1} ", "[1]", '[{"icao24":"a"}]', "5", '"s"', "null", "true",
              "{bad", "{'icao24': 'a'}", '{"a": 1} x', '{"a": NaN}', "", None]
    kept = {r.offset for r in M.json_objects(_records(spark, values)).collect()}
    assert kept == {0, 1, 2}


def test_few_members_are_read_from_the_same_objects(spark):
    # Made-up texts, most of them deliberately broken or no objects.
    values = ['{"a": 1, "b": "x"}', "{}", '{"a": null}', '{"a": {"b": 2}} ', '{"a": 1} x', '{"a": 1},{"a": 2}', '{"a": NaN}', "{'a': 1}",
              '[{"a": 1}]', "null", "1", "", None, '{"a": 1}]', '{"a": 1', '{"b": [1, 2], "a": 1.5}']
    records = _records(spark, values)
    found = []
    for staged, m in (M.staged_members(M.json_objects(records), ["a", "b"]), M.object_members(records, ["a", "b"])):
        columns = [f(n) for n in ("a", "b") for f in (lambda n: F.to_json(m.value(n)), m.json_type)]
        found.append(sorted(map(tuple, staged.select("offset", *columns).collect())))
    assert found[0] == found[1] and [r[0] for r in found[1]] == [0, 1, 2, 3, 15]


def test_callsign_cleaning(spark):
    df = spark.createDataFrame([("FL1     ",), ("\tFL1\n",), ("",), (None,), ("        ",), ("A B",),
                                (" X\u001c",)], "c string")
    got = [r[0] for r in df.select(clean_callsign(F.col("c"))).collect()]
    assert got == ["FL1", "FL1", None, None, "", "A B", "X"]


def test_numeric_coercion(spark):
    docs = [{"velocity": 230}, {"velocity": "230.5"}, {"velocity": None}, {}, {"velocity": "fast"},
            {"velocity": ""}, {"velocity": "12,5"}, {"velocity": True}, {"velocity": " 1e2 "}, {"velocity": [1]}]
    out = {r.offset: (r.velocity, r.bad_number)
           for r in M.coerce_numerics(M.json_objects(_records(spark, [json.dumps(d) for d in docs]))).collect()}
    assert out == {0: (230.0, False), 1: (230.5, False), 2: (None, False), 3: (None, False), 4: (None, True),
                   5: (None, True), 6: (None, True), 7: (None, True), 8: (100.0, False), 9: (None, True)}


def test_speed_bands_and_popups(spark):
    speeds = [150.0, 150.5, 250.0, 250.5, None, float("nan"), 2.5, 3.5]
    df = spark.createDataFrame([(s,) for s in speeds], "s double")
    bands = [r[0] for r in df.select(speed_band(F.col("s"))).collect()]
    assert bands == ["blue", "orange", "orange", "red", "blue", "blue", "blue", "blue"]
    pops = df.where(F.col("s").isin(2.5, 3.5)).select(
        marker_popup(F.lit(None).cast("string"), F.col("s"), F.lit(None).cast("double"))).collect()
    assert [r[0] for r in pops] == ["<b>N/A</b><br>Speed: 2 m/s<br>Altitude: 0 m",
                                    "<b>N/A</b><br>Speed: 4 m/s<br>Altitude: 0 m"]


def test_display_labels(spark):
    df = spark.createDataFrame([("AB12", "3c0001"), (None, "3c0002"), ("", None), ("LONGCALL10", "x")],
                               "c string, a string")
    got = [r[0] for r in df.select(display_label(F.col("c"), F.col("a"))).collect()]
    assert got == ["AB12     (3c0001)", "N/A      (3c0002)", "N/A      (unknown)", "LONGCALL10 (x)"]


def test_box_edges(spark):
    df = spark.createDataFrame([(35.0, -10.0), (70.0, 40.0), (70.25, 40.0), (None, 0.0), (60.0, 30.0), (0.0, 0.0)],
                               "latitude double, longitude double")
    wide = [(r.latitude, r.longitude) for r in within_box(df, WIDE_BOX).collect()]
    narrow = [(r.latitude, r.longitude) for r in within_box(df, NARROW_BOX).collect()]
    assert wide == [(35.0, -10.0), (70.0, 40.0), (60.0, 30.0)]
    assert narrow == [(35.0, -10.0), (60.0, 30.0)]


def test_validation_reasons_on_built_rows(spark):
    base = {"icao24": "3c0001", "time_position": 1, "on_ground": None}
    # Made-up messages, each breaking one storage rule.
    cases = [
        (base, None),
        ({**base, "time_position": None}, "null_key"),
        ({**base, "icao24": "3c0001abcdef"}, "too_long"),
        ({**base, "position_source": 40000}, "out_of_range"),
        ({**base, "velocity": "fast"}, "bad_number"),
        ({**base, "callsign": " " * 25}, None),
        ({**base, "callsign": "X" * 21}, "too_long"),
        ({**base, "time_position": "1"}, "null_key"),
    ]
    classified = M.classify_states(_records(spark, [json.dumps(d) for d, _ in cases]))
    got = {r.offset: (r.reason, r.on_ground) for r in classified.collect()}
    for i, (_, reason) in enumerate(cases):
        assert got[i][0] == reason
    assert got[0][1] is False


def test_values_keep_to_their_json_type(spark):
    text = '{"s": "1", "i": 12, "w": 100.0, "d": 1.5, "e": 1e5, "b": false, "n": null, "a": [1, null], "m": [1.5], "o": {}}'
    doc = J.parse_strict(F.lit(text))
    fits = {"string": {"s": "1"}, "bigint": {"i": 12, "w": 100}, "int": {"i": 12, "w": 100},
            "double": {"i": 12.0, "w": 100.0, "d": 1.5, "e": 1e5}, "boolean": {"b": False}, "array<int>": {"a": [1, None]}}
    for name, want in fits.items():
        data_type = spark.createDataFrame([], f"x {name}").schema["x"].dataType
        got = spark.range(1).select(*[J.typed_value(J.member(doc, k), data_type).alias(k) for k in "siwdebnamoz"]).first()
        assert {k: v for k, v in got.asDict().items() if v is not None} == want


def test_parse_takes_one_whole_document(spark):
    texts = ['{"a": 1}', '{"a": 1}]', '{"a": 1}] junk', '{"a": 1} x', '{"a": 1}, 2', '{"a": 1, "a": 2}', "{'a': 1}", "", "null", None,
             '{"a": 1}, "b1f6d0c27a944e0f"', '{"a": 1}, "b1f6d0c27a944e0f"] x', '{"a": 1}, 42]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    parsed = J.with_parsed(rows, "text", "doc").select("i", F.to_json("doc").alias("json")).collect()
    assert {r.i: r.json for r in parsed} == {0: '{"a":1}', 5: '{"a":2}', 8: "null"} | dict.fromkeys((1, 2, 3, 4, 6, 7, 9, 10, 11, 12))


def test_labels_pad_by_character(spark):
    names = [("AB\N{AIRPLANE}\N{EARTH GLOBE EUROPE-AFRICA}", "a"), ("ABCDEFGHIJ", None), ("", "b")]
    rows = spark.createDataFrame(names, "c string, i string")
    labels = [r[0] for r in rows.select(display_label(F.col("c"), F.col("i"))).collect()]
    assert labels == [names[0][0] + "     (a)", "ABCDEFGHIJ (unknown)", "N/A      (b)"]


def test_numbers_beyond_double_range_are_numbers(spark):
    df = spark.createDataFrame([('{"v": 1e400, "w": "Infinity"}',), ('{"v": -1e400, "w": 5}',)], "t string")
    staged, m = J.with_members(J.with_parsed(df, "t", "doc"), "doc", ["v", "w"])
    got = staged.select(m.json_type("v"), m.typed("v", T.DoubleType()), m.json_type("w"), m.typed("w", T.DoubleType())).collect()
    assert [tuple(r) for r in got] == [("DOUBLE", float("inf"), "STRING", None), ("DOUBLE", float("-inf"), "BIGINT", 5.0)]
