"""Batch jobs over landed API responses.

They turn raw responses into state rows, count outcomes so a failed fetch is
never mistaken for an empty sky, cap states per response as the collector
does, publish states as topic messages and export per-response CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import snapshots as S
from skyledger.schemas import NARROW_BOX, SNAPSHOT_HEAD, STATE_COLUMNS, STATE_FIELDS, WIDE_BOX
from skyledger.session import run_dir
from skyledger.sinks.files import CSV_OPTIONS, write_csv_by
from skyledger.sinks.messages import encode_json, write_topic
from skyledger.sources.tables import read_snapshot_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_responses(read_snapshot_table(spark, tables_dir))


def snapshot_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses per outcome: http_error, unparsable, no_states, empty, ok."""
    return S.outcome_counts(_responses(spark, tables_dir))


def explode_snapshot_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per non-empty state entry of each usable response."""
    return S.typed_states(S.entries_of(_responses(spark, tables_dir)))


def snapshot_head_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries at positions below 101 of each usable response, with their address."""
    staged, m = S.staged_entries(S.entries_of(_responses(spark, tables_dir), head=SNAPSHOT_HEAD))
    return staged.select("snapshot_id", F.col("pos").cast("int").alias("pos"), m.string("icao24").alias("icao24"))


def states_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable response: state entries in total and inside the wide box."""
    return S.state_counts(_responses(spark, tables_dir), WIDE_BOX)


def snapshot_messages(responses: DataFrame) -> DataFrame:
    """The collector's messages: first 101 wide-box states per response as JSON objects."""
    kept = S.boxed_head(responses, WIDE_BOX, SNAPSHOT_HEAD)
    fields = kept.select(
        "snapshot_id",
        F.col("pos").cast("int").alias("pos"),
        *S.entry_fields(F.col("entry")),
        F.col(S.EPOCH).alias("fetch_time"),
    )
    return fields.select("snapshot_id", "pos", encode_json(STATE_COLUMNS + ["fetch_time"]).alias("value"))


def publish_snapshot_states(spark: SparkSession, tables_dir: str, bootstrap: str | None = None,
                            topic: str = "adsb.states") -> DataFrame:
    """State messages built from landed responses; published to ``topic`` when a broker is given."""
    messages = snapshot_messages(_responses(spark, tables_dir))
    if bootstrap:
        write_topic(messages, bootstrap, topic)
    return messages


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose identical body landed more than once.

    One row per such landing: snapshot_id, landed_at, the body's SHA-256,
    the number of copies and the first snapshot_id holding it. Counts per
    body are pre-aggregated and joined back, so a body landed many times is
    never gathered into one group.
    """
    landed = read_snapshot_table(spark, tables_dir).where(
        (F.col("http_status") == 200) & F.col("body").isNotNull()
    ).select("snapshot_id", "landed_at", F.sha2("body", 256).alias("body_sha256"))
    copies = landed.groupBy("body_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.min("snapshot_id").alias("first_snapshot_id")
    ).where(F.col("copies") > 1)
    return landed.join(copies, "body_sha256").select(
        "snapshot_id", "landed_at", "body_sha256", "copies", "first_snapshot_id"
    )


# Columns of the per-response CSV files, read back with this schema.
CSV_FIELDS = [(n, T.StringType() if n == "sensors" else t) for n, t in STATE_FIELDS]
CSV_SCHEMA = T.StructType(
    [T.StructField("pos", T.IntegerType(), True)]
    + [T.StructField(n, t, True) for n, t in CSV_FIELDS]
    + [T.StructField("fetch_time", T.TimestampType(), True), T.StructField(S.EPOCH, T.LongType(), True)]
)


def export_csv(responses: DataFrame, path: str) -> DataFrame:
    """Write narrow-box states as one CSV file per response time and read them back.

    A body landed twice is exported once. Each response time becomes its
    own folder ``fetch_epoch=<epoch>`` holding a single file with a header,
    also when none of its states lies in the box.
    """
    distinct = S.usable(responses).dropDuplicates([S.EPOCH, "body"])
    kept = S.boxed_head(distinct, NARROW_BOX, None)
    rows = kept.select(
        F.col(S.EPOCH),
        F.col("pos").cast("int").alias("pos"),
        *[
            F.to_json(S.entry_field(F.col("entry"), n)).alias(n) if n == "sensors" else S.entry_field(F.col("entry"), n).alias(n)
            for n in STATE_COLUMNS
        ],
        F.timestamp_seconds(F.col(S.EPOCH)).alias("fetch_time"),
    )
    write_csv_by(rows, S.usable(responses), path, S.EPOCH, "pos")
    spark = responses.sparkSession
    # Quoted text may hold line breaks (callsigns wrapped in tabs and newlines).
    back = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return back.select(S.EPOCH, "pos", *STATE_COLUMNS, "fetch_time")


DUPLICATE_LANDINGS_SQL = """
WITH landed AS (SELECT snapshot_id, landed_at, sha256(body) AS body_sha256 FROM snapshots
                WHERE http_status = 200 AND body IS NOT NULL),
copies AS (SELECT body_sha256, count(*) AS copies, min(snapshot_id) AS first_snapshot_id
           FROM landed GROUP BY body_sha256 HAVING count(*) > 1)
SELECT l.snapshot_id, l.landed_at, l.body_sha256, c.copies, c.first_snapshot_id
FROM landed l JOIN copies c USING (body_sha256)
"""


def export_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow-box states of each response time, exported as CSV under the shared folder."""
    return export_csv(_responses(spark, tables_dir), run_dir(spark, "snapshot_csv"))
