"""Single flights from the position reports of aircraft.

A window over all reports of an aircraft would fill one task for an aircraft that
reports for years. Positions are therefore ordered within an hour first. What an
hour leaves, at most a few stretches without a long gap, is then ordered over the
aircraft's whole life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.geo import distance_km, has_place

#: Seconds without a position after which a new flight begins.
GAP_SECONDS = 1800
_HOUR = ["icao24", "_hour"]
_STRETCH = [*_HOUR, "_stretch"]


def _km(a: str, b: str) -> F.Column:
    return distance_km(F.col(f"{a}.latitude"), F.col(f"{a}.longitude"), F.col(f"{b}.latitude"), F.col(f"{b}.longitude"))


def positions(history: DataFrame) -> DataFrame:
    """One position of each aircraft and second: ``at`` (time_position, latitude, longitude).

    The earliest fetched one counts, then the smallest latitude and longitude.
    ``flying`` tells whether any report of that second was made in the air.
    """
    usable = history.where(has_place() & F.col("time_position").isNotNull())
    first = F.min(F.struct("fetch_time", "latitude", "longitude"))
    kept = usable.groupBy("icao24", "time_position").agg(first.alias("first"), F.bool_or(~F.col("on_ground")).alias("flying"))
    return kept.select("icao24", F.struct("time_position", "first.latitude", "first.longitude").alias("at"), "flying")


def _stretches(places: DataFrame, gap: int) -> DataFrame:
    """Positions with the one before them in the same hour, and the number of their stretch without a gap in it."""
    hours = places.withColumn("_hour", F.floor(F.col("at.time_position") / 3600))
    order = Window.partitionBy(*_HOUR).orderBy("at.time_position")
    known = hours.withColumn("before", F.lag("at").over(order))
    apart = F.coalesce(F.col("at.time_position") - F.col("before.time_position") > gap, F.lit(False))
    numbered = known.withColumn("_apart", apart).withColumn("_stretch", F.sum(F.col("_apart").cast("int")).over(order))
    return numbered.withColumn("before", F.when(~F.col("_apart"), F.col("before"))).drop("_apart")


def _flight_stretches(stretches: DataFrame, gap: int) -> DataFrame:
    """Each stretch with its flight's number and the flight's last position before it, if any."""
    summed = stretches.groupBy(*_STRETCH).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("positions"),
        F.sum(_km("before", "at")).alias("km"), F.bool_or("flying").alias("flying"))
    life = Window.partitionBy("icao24").orderBy("start.time_position")
    known = summed.withColumn("previous", F.lag("end").over(life))
    known = known.withColumn("previous", F.when(F.col("start.time_position") - F.col("previous.time_position") <= gap, F.col("previous")))
    return known.withColumn("flight", F.sum(F.col("previous").isNull().cast("int")).over(life))


def flights(history: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row a flight: when and where it began and ended, its positions and the distance along them.

    A flight is a series of positions of one aircraft, none more than ``gap`` seconds
    after the one before. Those without a report from the air are left out.
    """
    parts = _flight_stretches(_stretches(positions(history), gap), gap)
    whole = parts.groupBy("icao24", "flight").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("positions").alias("positions"),
        (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum(_km("previous", "start")), F.lit(0.0))).alias("distance_km"),
        F.bool_or("flying").alias("flying"))
    return whole.where("flying").select(
        "icao24", F.timestamp_seconds("start.time_position").alias("start_time"), F.timestamp_seconds("end.time_position").alias("end_time"),
        "positions", F.col("start.latitude").alias("start_latitude"), F.col("start.longitude").alias("start_longitude"),
        F.col("end.latitude").alias("end_latitude"), F.col("end.longitude").alias("end_longitude"), "distance_km")


def playback(history: DataFrame, step: int, gap: int = GAP_SECONDS) -> DataFrame:
    """Where each aircraft in flight was at every multiple of ``step`` seconds.

    Between two positions the aircraft moves evenly with time, along the shorter way
    round the globe. ``reported`` marks moments at which it has a position.
    """
    stretches = _stretches(positions(history), gap)
    parts = _flight_stretches(stretches, gap)
    flying = parts.groupBy("icao24", "flight").agg(F.bool_or("flying").alias("_flew")).where("_flew")
    parts = parts.join(flying, ["icao24", "flight"]).select(*_STRETCH, "previous")
    moves = stretches.join(parts, _STRETCH).select("icao24", "at", F.coalesce("before", "previous").alias("before"))
    to, since = F.col("at.time_position"), F.col("before.time_position")
    first = F.coalesce(F.floor(since / step) + 1, F.ceil(to / step))
    last = F.floor(to / step)
    frames = F.when(first <= last, F.sequence(first, last))
    rows = moves.select("icao24", "at", "before", F.explode(frames).alias("frame")).withColumn("time", F.col("frame") * step)
    reported = F.col("time") == to
    share = (F.col("time") - since) / (to - since)
    lat, lon = (lambda c: F.col(f"before.{c}")), F.col("before.longitude")
    east = F.pmod(F.col("at.longitude") - lon, F.lit(360.0))
    turned = lon + share * F.when(east > 180, east - 360).otherwise(east)
    longitude = F.when(reported, F.col("at.longitude")).otherwise(turned)
    return rows.select(
        "icao24", F.timestamp_seconds("time").alias("frame_time"),
        F.when(reported, F.col("at.latitude")).otherwise(lat("latitude") + share * (F.col("at.latitude") - lat("latitude"))).alias("latitude"),
        F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude).alias("longitude"),
        reported.alias("reported"))


def busiest_moments(found: DataFrame) -> DataFrame:
    """For every hour, how many flights were in progress, at most at once, when first, and on average.

    Starts and ends are counted by second before they are put in order, so an hour
    has 3,600 rows at most, however many flights it holds.
    """
    span = found.select(F.unix_seconds("start_time").alias("start"), F.unix_seconds("end_time").alias("end"))
    hours = span.select("start", "end", F.explode(F.sequence(F.floor(F.col("start") / 3600), F.floor(F.col("end") / 3600))).alias("h"))
    inside = hours.select("h", F.greatest(F.col("start") - F.col("h") * 3600, F.lit(0)).alias("start"),
                          F.least(F.col("end") - F.col("h") * 3600, F.lit(3599)).alias("end"))
    changes = inside.select("h", F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("begun"), (F.col("end") - F.col("start") + 1).alias("seconds")),
        F.struct((F.col("end") + 1).alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("begun"), F.lit(0).cast("long").alias("seconds")))))
    by_second = changes.groupBy("h", "second").agg(*(F.sum(c).alias(c) for c in ("change", "begun", "seconds")))
    level = by_second.withColumn("level", F.sum("change").over(Window.partitionBy("h").orderBy("second")))
    top = F.max(F.struct("level", (-F.col("second")).alias("sooner")))
    return level.groupBy("h").agg(F.sum("begun").alias("flights"), top.alias("top"), F.sum("seconds").alias("seconds")).select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "flights", F.col("top.level").alias("peak"),
        F.timestamp_seconds(F.col("h") * 3600 - F.col("top.sooner")).alias("peak_time"), (F.col("seconds") / 3600).alias("mean_flights"))
