"""Brute-force Python versions of the map and snapshot rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

from brute_states import FIELDS, is_number, strict_json, typed


def positioned(recs):
    for r in recs:
        ok, doc = strict_json(r["value"])
        if not ok or not isinstance(doc, dict):
            continue
        lat, lon = doc.get("lat"), doc.get("lon")
        if not (is_number(lat) and is_number(lon)) or lat == 0 or lon == 0:
            continue
        cs = doc.get("callsign")
        yield r, {"callsign": cs if isinstance(cs, str) else None, "latitude": float(lat), "longitude": float(lon),
                  "velocity": _number(doc, "speed"), "baro_altitude": _number(doc, "alt")}


def _number(doc, key):
    return float(doc[key]) if is_number(doc.get(key)) else None


def band(speed):
    s = speed if speed is not None and speed == speed else 0
    return "red" if s > 250 else "orange" if s > 150 else "blue"


def popup(m):
    c = m["callsign"] if m["callsign"] is not None else "N/A"
    s = "0" if m["velocity"] is None else f"{m['velocity']:.0f}"
    a = "0" if m["baro_altitude"] is None else f"{m['baro_altitude']:.0f}"
    return f"<b>{c}</b><br>Speed: {s} m/s<br>Altitude: {a} m"


def responses(snaps):
    """(snapshot, outcome, time, states)."""
    for s in snaps:
        if s["http_status"] != 200:
            yield s, "http_error", None, None
            continue
        ok, doc = strict_json(s["body"].encode("utf-8") if s["body"] is not None else None)
        t = doc.get("time") if ok and isinstance(doc, dict) else None
        if not ok or not isinstance(doc, dict) or typed(t, "int") is None:
            yield s, "unparsable", None, None
            continue
        states = doc.get("states")
        if not isinstance(states, list):
            yield s, "no_states", t, None
            continue
        entries = [e for e in states if e is not None and e != []]
        yield s, ("ok" if entries else "empty"), t, states


def entry_row(entry):
    vals = entry if isinstance(entry, list) else []
    row = {}
    for i, (name, kind) in enumerate(FIELDS):
        v = typed(vals[i], kind) if i < len(vals) else None
        if name == "position_source" and v is not None and not -(2**31) <= v < 2**31:
            v = None
        row[name] = v
    return row


def in_box(row, lat_min, lat_max, lon_min, lon_max):
    lat, lon = row["latitude"], row["longitude"]
    return lat is not None and lon is not None and lat_min <= lat <= lat_max and lon_min <= lon <= lon_max


def epoch_ts(t):
    return dt.datetime.fromtimestamp(t, tz=dt.timezone.utc)


def message(row, t):
    out = dict(row)
    out["sensors"] = list(row["sensors"]) if row["sensors"] is not None else None
    out["fetch_time"] = t
    return json.dumps(out, sort_keys=True)
