"""Plain Python versions of the traffic jobs, over lists of archive rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

UTC = dt.timezone.utc


def km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def placed(r) -> bool:
    return r.latitude not in (None, 0) and r.longitude not in (None, 0)


def close_approaches(rows, max_km, max_metres):
    points = sorted({(r.time_position, r.icao24, r.latitude, r.longitude, r.baro_altitude) for r in rows
                     if not r.on_ground and placed(r) and r.time_position is not None and r.baro_altitude is not None})
    found = defaultdict(list)
    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if b[0] - a[0] > 60:
                break
            if a[1] != b[1] and abs(a[4] - b[4]) <= max_metres and (d := km(a[2:4], b[2:4])) <= max_km:
                found[tuple(sorted((a[1], b[1])))].append((d, a[0]))
    return {k: (len(v), min(d for d, _ in v), min(t for _, t in v)) for k, v in found.items()}


def tracks(rows):
    """Flights as (icao24, [(time, lat, lon), ...])."""
    first, flying = {}, set()
    for r in rows:
        if placed(r) and r.time_position is not None:
            key = r.icao24, r.time_position
            first[key] = min(first.get(key, (r.fetch_time, 999, 999)), (r.fetch_time, r.latitude, r.longitude))
            flying |= {key} if not r.on_ground else set()
    series = []
    for icao, t in sorted(first):
        if not series or series[-1][0] != icao or t - series[-1][1][-1][0] > 1800:
            series.append((icao, []))
        series[-1][1].append((t, *first[icao, t][1:]))
    return [(i, p) for i, p in series if any((i, t) in flying for t, _, _ in p)]


def flights(rows):
    return {(i, p[0][0]): (p[-1][0], len(p), *p[0][1:], *p[-1][1:], sum(km(a[1:], b[1:]) for a, b in pairwise(p)))
            for i, p in tracks(rows)}


def playback(rows, step):
    found = {}
    for icao, p in tracks(rows):
        known = {t: (lat, lon, True) for t, lat, lon in p}
        for t in range(-(-p[0][0] // step) * step, p[-1][0] + 1, step):
            if t in known:
                lat, lon, reported = known[t]
            else:
                a, b = max(x for x in p if x[0] < t), min(x for x in p if x[0] > t)
                share = (t - a[0]) / (b[0] - a[0])
                turn = (b[2] - a[2]) % 360
                lat, lon, reported = a[1] + share * (b[1] - a[1]), a[2] + share * (turn - 360 if turn > 180 else turn), False
            found[icao, t] = (lat, (lon + 180) % 360 - 180, reported)
    return found


def peaks(rows):
    seconds, seen = Counter(), defaultdict(set)
    for n, (_, p) in enumerate(tracks(rows)):
        for t in range(p[0][0], p[-1][0] + 1):
            seconds[t] += 1
            seen[t // 3600].add(n)
    found = {}
    for h, own in seen.items():
        most = max(seconds[t] for t in range(h * 3600, h * 3600 + 3600))
        found[h * 3600] = (len(own), most, next(t for t in range(h * 3600, h * 3600 + 3600) if seconds[t] == most),
                           sum(seconds[t] for t in range(h * 3600, h * 3600 + 3600)) / 3600)
    return found


def airfield_of(rows, reach=2.0):
    """The airfield of each distinct ground place."""
    places = sorted({(r.latitude, r.longitude) for r in rows if r.on_ground and placed(r)})
    root = {p: p for p in places}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(places, 2):
        if b[0] - a[0] <= 0.02 and km(a, b) <= reach:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {p: find(p) for p in places}


def airfields(rows):
    own = airfield_of(rows)
    ground = [(own[r.latitude, r.longitude], r.icao24) for r in rows if r.on_ground and placed(r)]
    reports = Counter(a for a, _ in ground)
    return {a: (sum(x == a for x in own.values()), n, len({i for x, i in ground if x == a})) for a, n in reports.items()}


def routes(rows):
    own, found = airfield_of(rows), defaultdict(list)
    for (icao, start), (end, _, a, b, c, d, _) in flights(rows).items():
        found[own.get((a, b), (None, None)) + own.get((c, d), (None, None))].append((icao, (end - start) / 60))
    return {k: (len(v), len({i for i, _ in v}), sum(m for _, m in v) / len(v)) for k, v in found.items()}


def same(got: dict, want: dict) -> bool:
    """Equal keys and values, decimals to a millionth."""
    def near(a, b):
        return abs(a - b) <= 1e-6 * max(1, abs(b)) if isinstance(b, float) else a == b

    return got.keys() == want.keys() and all(near(a, b) for k in want for a, b in zip(got[k], want[k], strict=True))


def epoch(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=UTC).timestamp())
