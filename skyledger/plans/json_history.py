"""Batch job over raw JSON-lines state files: clean, validate, deduplicate, load.

The files hold one state message per line. Lines are validated under the
stored table's rules; valid ones are converted (numeric text accepted,
callsign cleaned, null on_ground false) and reduced to one row per
(icao24, time_position), the one with the smallest last_contact. The job
loads three outputs: the analytics table, a Parquet copy partitioned by UTC
date of time_position, and per-country aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import messages as M
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.stats import country_stats
from skyledger.schemas import STATE_COLUMNS, STORED_KEY
from skyledger.sinks.files import utc_date_of_epoch, write_parquet_by
from skyledger.sources.files import read_json_lines


def clean_json_history(spark: SparkSession, pattern: str) -> DataFrame:
    """Valid, converted rows of the JSON files, one per key with the smallest last_contact."""
    classified = M.classify_states(read_json_lines(spark, pattern))
    valid = M.valid_states(classified).withColumn(
        "position_source", F.col("position_source").cast("int")
    )
    keep = [c for c in STATE_COLUMNS if c not in STORED_KEY and c != "last_contact"]
    # last_contact may be null; nulls sort last so a known contact time wins.
    ordered = valid.withColumn("_contact", F.coalesce(F.col("last_contact"), F.lit(2**62)))
    kept = first_per_key(ordered, key=STORED_KEY, order=["_contact"], keep=["last_contact"] + keep)
    return kept.select(*STATE_COLUMNS)


def batch_process_json_history(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    """Run the whole batch job; returns the analytics table's rows as written."""
    rows = clean_json_history(spark, pattern)
    analytics = f"{out_dir}/analytics"
    rows.write.mode("overwrite").parquet(analytics)
    written = spark.read.parquet(analytics)
    write_parquet_by(
        written.withColumn("date", utc_date_of_epoch("time_position")), f"{out_dir}/by_date", "date", "overwrite"
    )
    country_stats(written).write.mode("overwrite").parquet(f"{out_dir}/country_stats")
    return spark.read.parquet(analytics)
