"""Ground speeds for reports that lack one, estimated from the rest of the archive.

The estimate is the mean speed of the aircraft, in the air or on the ground. An
aircraft with few reports is drawn towards the mean of all that fly at its altitude,
as if it had PRIOR_REPORTS more of them. The model is sums and counts, so it is fitted
in one pass and any number of reports of one aircraft costs a task a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.stats import valid_speed

PRIOR_REPORTS = 2.0
BAND_METRES = 1000


def estimate_speeds(history: DataFrame, held_out: Column) -> DataFrame:
    """One row for each (icao24, time_position) that is held out or has no speed, with an estimate.

    ``held_out`` is a condition on time_position; speeds of such keys are not used.
    Without any speed to learn from, estimates are 0.
    """
    band = F.floor(F.col("baro_altitude") / BAND_METRES)
    rows = history.where("icao24 is not null and time_position is not null").select(
        "icao24", "time_position", "on_ground", band.alias("band"), valid_speed().alias("speed"), held_out.alias("held_out"))
    known = rows.where(~F.col("held_out") & F.col("speed").isNotNull())
    mean = lambda name: [F.sum("speed").alias(f"{name}_sum"), F.count("speed").alias(f"{name}_n")]
    own = known.groupBy("icao24", "on_ground").agg(*mean("own"))
    bands = known.groupBy("on_ground", "band").agg(*mean("band"))  # a few dozen rows
    overall = known.agg(F.coalesce(F.avg("speed"), F.lit(0.0)).alias("overall")).first()["overall"]
    wanted = rows.groupBy("icao24", "time_position").agg(
        F.bool_and("held_out").alias("held_out"), F.count("speed").alias("speeds"), F.bool_and("on_ground").alias("on_ground"),
        F.min("band").alias("band")).where("held_out or speeds = 0")
    bands = bands.select(F.col("on_ground").alias("_ground"), F.col("band").alias("_band"), (F.col("band_sum") / F.col("band_n")).alias("prior"))
    found = wanted.join(own, ["icao24", "on_ground"], "left").join(
        bands, (F.col("on_ground") == F.col("_ground")) & F.col("band").eqNullSafe(F.col("_band")), "left")
    prior, n = F.coalesce("prior", F.lit(overall)), F.coalesce("own_n", F.lit(0))
    estimate = (F.coalesce("own_sum", F.lit(0.0)) + prior * PRIOR_REPORTS) / (n + PRIOR_REPORTS)
    return found.select("icao24", "time_position", "held_out", F.greatest(estimate, F.lit(0.0)).alias("estimated_velocity"))
