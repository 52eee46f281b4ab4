"""Change capture: decoding change events and applying them to a table copy.

Change records carry the key as JSON (``{"stat_id": N}``) and an envelope
``{before, after, op, ts_ms, source}``. A null value is a tombstone that
follows a delete. All changes of one key sit in one topic partition in offset
order, so the record with the highest offset is the key's latest change.

``apply_changes`` builds the next version of the copy from the current one
and a batch of changes: keys whose latest change is newer than what the
copy holds are replaced (or removed for a delete). The copy keeps the
partition and offset of the change behind each row, so applying a batch a
second time, or an older batch after a newer one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import RECORD_ID, STATISTICS_ROW

KEY_SCHEMA = T.StructType([T.StructField("stat_id", T.LongType(), True)])
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("before", STATISTICS_ROW, True),
        T.StructField("after", STATISTICS_ROW, True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType(), True)]), True),
    ]
)
DELETE = "d"
_LATEST = "_latest"


def decode_changes(records: DataFrame) -> DataFrame:
    """Change records with their key, operation and row images; tombstones give op null.

    Output: topic, partition, offset, stat_id, op, before, after, ts_ms,
    source_ts_ms, and ``is_tombstone``.
    """
    env = F.from_json(F.col("value").cast("string"), ENVELOPE_SCHEMA)
    key = F.from_json(F.col("key").cast("string"), KEY_SCHEMA)
    return records.select(
        *RECORD_ID,
        "timestamp",
        key.getField("stat_id").alias("stat_id"),
        F.col("value").isNull().alias("is_tombstone"),
        env.alias("env"),
    ).select(
        *RECORD_ID,
        "stat_id",
        F.col("env.op").alias("op"),
        F.col("env.before").alias("before"),
        F.col("env.after").alias("after"),
        F.col("env.ts_ms").alias("ts_ms"),
        F.col("env.source.ts_ms").alias("source_ts_ms"),
        "is_tombstone",
        "timestamp",
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key, the change with the highest offset (tombstones ignored).

    A grouped ``max`` over (partition, offset, op, after): partial
    aggregation keeps one row per key per task before the shuffle.
    """
    live = changes.where(~F.col("is_tombstone"))
    latest = live.groupBy("stat_id").agg(
        F.max(F.struct("partition", "offset", "op", "after")).alias(_LATEST)
    )
    return latest.select(
        "stat_id",
        F.col(f"{_LATEST}.partition").alias("_partition"),
        F.col(f"{_LATEST}.offset").alias("_offset"),
        F.col(f"{_LATEST}.op").alias("_op"),
        F.col(f"{_LATEST}.after").alias("_after"),
    )


def _copy_rows(latest: DataFrame) -> DataFrame:
    """Rows of the copy from latest changes: the after image, kept for non-deletes."""
    return latest.select(
        "stat_id",
        F.col("_after.origin_country").alias("origin_country"),
        F.timestamp_micros(F.col("_after.window_start")).alias("window_start"),
        F.col("_after.flight_count").alias("flight_count"),
        F.col("_after.avg_velocity").alias("avg_velocity"),
        F.col("_after.max_velocity").alias("max_velocity"),
        F.timestamp_micros(F.col("_after.updated_at")).alias("updated_at"),
        "_partition",
        "_offset",
        (F.col("_op") == DELETE).alias("_deleted"),
    )


def apply_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The next version of the copy after a batch of decoded changes.

    ``current`` is the previous version (with its ``_partition``,
    ``_offset`` and ``_deleted`` columns) or None for the first batch.
    Deleted keys stay as markers so that a replayed older create cannot
    bring them back; ``current_rows`` drops them for readers.
    """
    incoming = _copy_rows(latest_changes(changes))
    if current is None:
        return incoming
    # Full outer join on the key: each side is one row per key.
    joined = current.alias("c").join(incoming.alias("n"), "stat_id", "full_outer")
    newer = F.col("n._offset").isNotNull() & (
        F.col("c._offset").isNull() | (F.col("n._offset") > F.col("c._offset"))
    )
    cols = [c for c in incoming.columns if c != "stat_id"]
    return joined.select(
        "stat_id", *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in cols]
    )


def current_rows(version: DataFrame) -> DataFrame:
    """Readable rows of a copy version: deletes removed, bookkeeping dropped."""
    return version.where(~F.col("_deleted")).drop("_partition", "_offset", "_deleted")


def counts_by_op(changes: DataFrame) -> DataFrame:
    """Per operation (null for tombstones): event count and distinct keys."""
    return changes.groupBy("op").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("stat_id").alias("keys")
    )


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many keys were inserted, updated (any value changed) and deleted between two versions."""
    row = lambda df, name: current_rows(df).select("stat_id", F.struct(*[c for c in current_rows(df).columns if c != "stat_id"]).alias(name))
    joined = row(before, "old").join(row(after, "new"), "stat_id", "full_outer")
    old, new = F.col("old"), F.col("new")
    return joined.agg(F.count_if(old.isNull()).alias("inserted"),
                      F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("updated"),
                      F.count_if(new.isNull()).alias("deleted"))


#: Offsets in a row that one task puts in order at most.
OFFSETS = 100_000


def versions(records: DataFrame, offsets: int = OFFSETS) -> DataFrame:
    """Every version that a row of the table ever had, numbered, with the time in which it held.

    A change starts a version, unless it deletes the row, and ends the one before it.
    A change that was delivered again, with the same key and value, counts once, at
    its lowest offset. Changes of a key are put in order within ranges of offsets, and
    the ranges after that, so that a key with very many changes fills no task.
    """
    key = F.from_json(F.col("key").cast("string"), KEY_SCHEMA).getField("stat_id").alias("stat_id")
    once = (records.where(F.col("value").isNotNull()).groupBy(key, "value").agg(F.min("offset").alias("offset")))
    env = F.from_json(F.col("value").cast("string"), ENVELOPE_SCHEMA).alias("env")
    changes = once.select("stat_id", "offset", env).select(
        "stat_id", "offset", "env.after", F.struct(F.col("env.source.ts_ms").alias("ms")).alias("at"),
        (F.col("env.op") != DELETE).cast("int").alias("starts"), F.floor(F.col("offset") / offsets).alias("range"))
    near = Window.partitionBy("stat_id", "range").orderBy("offset")
    ordered = changes.withColumns({"number": F.sum("starts").over(near), "next": F.lead("at").over(near)})
    far = Window.partitionBy("stat_id").orderBy("range")
    ranges = changes.groupBy("stat_id", "range").agg(F.sum("starts").alias("n"), F.min_by("at", "offset").alias("first")).select(
        "stat_id", "range", (F.sum("n").over(far) - F.col("n")).alias("earlier"), F.lead("first").over(far).alias("following"))
    time = lambda c: F.timestamp_millis(F.col(c))
    found = ordered.where("starts = 1").join(ranges, ["stat_id", "range"]).withColumn("ends", F.coalesce("next", "following"))
    return found.select("stat_id", (F.col("number") + F.col("earlier")).cast("int").alias("version"), "after.origin_country",
                        F.timestamp_micros("after.window_start").alias("window_start"), "after.flight_count", "after.avg_velocity",
                        "after.max_velocity", time("at.ms").alias("valid_from"), time("ends.ms").alias("valid_to"))
