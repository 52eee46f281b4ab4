"""Brute-force Python versions of the state-topic rules, for checking the Spark jobs.

They read the Parquet tables with pyarrow and apply each rule record by record
with the standard ``json`` module, so they share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

FIELDS = [
    ("icao24", "str"), ("callsign", "str"), ("origin_country", "str"), ("time_position", "int"),
    ("last_contact", "int"), ("longitude", "float"), ("latitude", "float"), ("baro_altitude", "float"),
    ("on_ground", "bool"), ("velocity", "float"), ("true_track", "float"), ("vertical_rate", "float"),
    ("sensors", "ints"), ("geo_altitude", "float"), ("squawk", "str"), ("spi", "bool"),
    ("position_source", "int"),
]
MEASURES = ["longitude", "latitude", "baro_altitude", "velocity", "true_track", "vertical_rate", "geo_altitude"]
NUMERIC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_MISSING = object()


def _no_constants(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def strict_json(raw: bytes | None):
    """(ok, document); ok is False for null, undecodable or non-strict text."""
    if raw is None:
        return False, None
    try:
        return True, json.loads(raw.decode("utf-8"), parse_constant=_no_constants, object_pairs_hook=_no_duplicates)
    except (ValueError, UnicodeDecodeError):
        return False, None


def records(tables_dir: str, name: str = "state_messages") -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_number(v) -> bool:
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def typed(v, kind):
    if kind == "str":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if is_int(v) and -(2**63) <= v < 2**63 else None
    if kind == "float":
        return float(v) if is_number(v) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if kind == "ints":
        if isinstance(v, list) and all(x is None or is_int(x) for x in v):
            return tuple(v)
        return None
    raise ValueError(kind)


def decode(doc: dict) -> dict:
    out = {}
    for name, kind in FIELDS:
        v = typed(doc.get(name), kind)
        if name == "position_source" and v is not None and not -(2**31) <= v < 2**31:
            v = None
        out[name] = v
    return out


def clean_callsign(v):
    if not isinstance(v, str) or v == "":
        return None
    return v.strip()


def coerce(v):
    """(value, bad) of one measure."""
    if v is _MISSING or v is None:
        return None, False
    if is_number(v):
        return float(v), False
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v.strip()), False
    return None, True


def reason_and_row(rec: dict):
    ok, doc = strict_json(rec["value"])
    if not ok:
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    row = {}
    bad = False
    for m in MEASURES:
        row[m], b = coerce(doc.get(m, _MISSING))
        bad = bad or b
    if bad:
        return "bad_number", None
    icao24 = typed(doc.get("icao24"), "str")
    tp = typed(doc.get("time_position"), "int")
    if icao24 is None or tp is None:
        return "null_key", None
    callsign = clean_callsign(doc.get("callsign"))
    country = typed(doc.get("origin_country"), "str")
    squawk = typed(doc.get("squawk"), "str")
    if (len(icao24) > 10 or (squawk is not None and len(squawk) > 10)
            or (callsign is not None and len(callsign) > 20) or (country is not None and len(country) > 100)):
        return "too_long", None
    ps = doc.get("position_source")
    if is_int(ps) and not -32768 <= ps <= 32767:
        return "out_of_range", None
    row.update(
        icao24=icao24, callsign=callsign, origin_country=country, time_position=tp,
        last_contact=typed(doc.get("last_contact"), "int"),
        on_ground=typed(doc.get("on_ground"), "bool") or False,
        sensors=typed(doc.get("sensors"), "ints"), squawk=squawk, spi=typed(doc.get("spi"), "bool"),
        position_source=ps if is_int(ps) else None,
    )
    return None, row


def label(doc: dict) -> str:
    c = clean_callsign(doc.get("callsign"))
    shown = c if c else "N/A"
    icao = doc.get("icao24")
    return f"{shown:<8} ({icao if isinstance(icao, str) else 'unknown'})"


def event_time(doc: dict, ts: dt.datetime) -> dt.datetime:
    ft = doc.get("fetch_time")
    if is_int(ft):
        return dt.datetime.fromtimestamp(ft, tz=dt.timezone.utc)
    return ts


def first_arrivals(recs: list[dict]) -> dict:
    """(icao24, time_position) -> (record, row) of the first valid arrival."""
    best: dict = {}
    for rec in recs:
        reason, row = reason_and_row(rec)
        if reason is not None:
            continue
        key = (row["icao24"], row["time_position"])
        order = (rec["timestamp"], rec["partition"], rec["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, rec, row)
    return {k: (v[1], v[2]) for k, v in best.items()}
