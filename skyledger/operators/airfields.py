"""Airfields from the places where aircraft report being on the ground.

Places within reach of each other are linked, and an airfield is everything that
links connect. A busy airfield has very many places, so they are first gathered in
cells small enough for all places in one to be linked. Cells are then linked by one
place of each. Only where that leaves a doubt are all places of two cells compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.geo import axes, cell, distance_km, has_place, near_pairs
from skyledger.session import written

REACH_KM = 2.0


def _joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that sends neither side through the driver: both grow with the archive, and their files look small."""
    return left.join(right.hint("merge"), on, how)


def connected(links: DataFrame) -> DataFrame:
    """node and ``root``, the smallest node that links (a, b) lead to, of every node in a link.

    Each step hangs the larger neighbours of a node under its smallest one, and then
    the node itself; it ends when nothing moves. Long chains take a number of steps
    that grows with the logarithm of their length.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = _joined(both, least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = _joined(hung, least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(rest.union(least).where("u != v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())


def ground_reports(history: DataFrame) -> DataFrame:
    """Reports from the ground with a usable place."""
    return history.where(F.col("on_ground") & has_place()).select("icao24", "latitude", "longitude")


def airfield_places(reports: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Every distinct place of ``reports`` with its number of reports and ``airfield``.

    ``airfield`` (latitude, longitude) is the southernmost place that is connected to
    it by steps of ``reach_km`` at most, of several the one with the smallest longitude.
    """
    space = axes(F.col("latitude"), F.col("longitude"))
    side = reach_km / 4
    places = reports.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("reports"))
    places = written(places.withColumn("node", cell(space, [side] * 3)), "ground-places")
    nodes = places.groupBy("node").agg(F.min(F.struct("latitude", "longitude")).alias("p")).select("node", "p.latitude", "p.longitude")
    apart = distance_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    # Two cells may hold places within reach if the chosen ones are up to two cell diagonals further apart.
    near = near_pairs(nodes, space, [reach_km + 4 * side] * 3).select(
        F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"), apart.alias("km"))
    near = written(near.where(F.col("km") <= reach_km + 4 * side), "near-cells")
    sure = near.where(F.col("km") <= reach_km).select("a", "b")
    roots = connected(sure)
    root_of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    doubt = _joined(_joined(near.where(F.col("km") > reach_km), root_of("a"), "a", "left"), root_of("b"), "b", "left")
    doubt = doubt.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")
    own = lambda side: places.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("latitude", "longitude")))
    exact = distance_km(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    more = written(_joined(_joined(doubt, own("a"), "a"), own("b"), "b").where(exact <= reach_km).select("a", "b").distinct(), "cell-links")
    if not more.isEmpty():
        roots = connected(sure.union(more))
    known = _joined(places, roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    southern = known.groupBy("root").agg(F.min(F.struct("latitude", "longitude")).alias("airfield"))
    return _joined(known, southern, "root").select("latitude", "longitude", "reports", "airfield")


def airfields(history: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """One row an airfield: its southernmost place, distinct places, reports and distinct aircraft."""
    reports = ground_reports(history)
    places = written(airfield_places(reports, reach_km), "airfield-places")
    sizes = places.groupBy("airfield").agg(F.count(F.lit(1)).alias("positions"), F.sum("reports").alias("reports"))
    seen = _joined(reports.distinct(), places, ["latitude", "longitude"]).groupBy("airfield").agg(F.count_distinct("icao24").alias("aircraft"))
    return _joined(sizes, seen, "airfield").select("airfield.latitude", "airfield.longitude", "positions", "reports", "aircraft")


def routes(found: DataFrame, places: DataFrame) -> DataFrame:
    """Flights between each two airfields: their number, distinct aircraft and mean duration.

    ``found`` are flights and ``places`` those of ``airfield_places``. A flight that begins
    or ends elsewhere has an unknown (null) airfield there.
    """
    at = lambda end, name: places.select(F.col("latitude").alias(f"{end}_latitude"), F.col("longitude").alias(f"{end}_longitude"), F.col("airfield").alias(name))
    known = _joined(found, at("start", "from"), ["start_latitude", "start_longitude"], "left")
    known = _joined(known, at("end", "to"), ["end_latitude", "end_longitude"], "left")
    minutes = (F.unix_seconds("end_time") - F.unix_seconds("start_time")) / 60
    return known.groupBy("from", "to").agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("icao24").alias("aircraft"),
                                           F.avg(minutes).alias("mean_minutes")).select(
        F.col("from.latitude").alias("from_latitude"), F.col("from.longitude").alias("from_longitude"),
        F.col("to.latitude").alias("to_latitude"), F.col("to.longitude").alias("to_longitude"), "flights", "aircraft", "mean_minutes")
