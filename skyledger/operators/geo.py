"""Distances on the globe, and joins of places that are near each other.

Places are dealt to cubes of a grid through the globe. Cubes have no poles and no
180th meridian, and two places within reach of each other lie in touching ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere of EARTH_KM (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h))) * (2 * EARTH_KM)


def has_place() -> Column:
    """Both coordinates are there and neither is 0, which stands for a missing one."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("latitude") != 0) & (F.col("longitude") != 0)


def axes(lat: Column, lon: Column) -> list[Column]:
    """Kilometres from the centre of the globe along three axes."""
    flat = F.cos(F.radians(lat)) * EARTH_KM
    return [flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_KM]


def cell(values: list[Column], sizes: list[float]) -> Column:
    """The grid cell of a point given by its place on each axis."""
    return F.struct(*(F.floor(v / s).alias(f"c{i}") for i, (v, s) in enumerate(zip(values, sizes))))


def _touched(value: Column, reach: float, size: float) -> Column:
    """Grid numbers along one axis of everything within ``reach``; cells are at least twice as large as that."""
    return F.array_distinct(F.array(F.floor((value - reach) / size), F.floor((value + reach) / size)))


#: Side of a cell in reaches. A point is copied to each cell that it reaches into, which are few if cells are large.
CELL_SIDE = 6
#: Points of one cell that are kept together when cells are joined; denser cells are split.
CELL_ROWS = 2_000


def looks(points: DataFrame, values: list[Column], reach: list[float], sizes: list[float]) -> DataFrame:
    """Each row of ``points`` as ``a`` with every ``cell`` it looks into: its own (``inside``) and those after it that it reaches."""
    names = [f"c{i}" for i in range(len(values))]
    found = points.select(F.struct("*").alias("a"), cell(values, sizes).alias("own"),
                          *(_touched(*x).alias(n) for n, *x in zip(names, values, reach, sizes)))
    for name in names:
        found = found.withColumn(name, F.explode(name))
    found = found.select("a", F.struct(*names).alias("cell"), "own").where("cell >= own")
    return found.select("a", "cell", (F.col("cell") == F.col("own")).alias("inside"))


def near_pairs(points: DataFrame, values: list[Column], reach: list[float], cell_rows: int = CELL_ROWS) -> DataFrame:
    """Candidate pairs ``a`` and ``b`` of different rows of ``points`` that are within ``reach`` along every axis.

    ``points`` are distinct rows and ``values`` their place on each axis. Every such pair
    comes once, in either order; the caller tests the exact distance. Of two cells only
    the points of one look into the other. The rows of a cell with more than ``cell_rows``
    points are split over several keys, each of which meets all points that look into the cell.
    """
    sizes = [CELL_SIDE * r for r in reach]
    placed = points.select(F.struct("*").alias("b"), cell(values, sizes).alias("cell"))
    # At most one row for every cell_rows points, so it is small enough to go to every task.
    dense = F.broadcast(placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
                        .select("cell", F.ceil(F.col("n") / cell_rows).cast("int").alias("splits")))
    splits = F.coalesce("splits", F.lit(1))
    placed = placed.join(dense, "cell", "left").select("b", "cell", F.pmod(F.xxhash64("b"), splits).cast("int").alias("split"))
    looking = looks(points, values, reach, sizes).join(dense, "cell", "left").select(
        "a", "inside", "cell", F.explode(F.sequence(F.lit(0), splits - 1)).alias("split"))
    return looking.join(placed.hint("merge"), ["cell", "split"]).where("not inside or a < b").select("a", "b")
