"""Structured Streaming jobs over topic records.

Every job takes a streaming DataFrame of topic records (from Kafka via
``sources.topics.read_topic_stream`` or from landed files via
``sources.topics.landed_stream``), a checkpoint folder and its sink folders.
Offsets live in the checkpoint, so a stopped job resumes where it left off.

Sinks written from ``foreachBatch`` are keyed by the query's id, which its
checkpoint keeps, and the micro-batch id: a replayed batch overwrites exactly
what its first attempt wrote, and a query with a new checkpoint, whose batches
count from 0 again, adds to what earlier ones stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import markers as K
from skyledger.operators import messages as M
from skyledger.operators.stats import COUNTRY
from skyledger.schemas import HISTORY_SCHEMA, STATE_COLUMNS, STORED_KEY, STORED_SCHEMA
from skyledger.sinks.appended import BATCH, DAY, RUN, read_appended
from skyledger.sinks.files import utc_date, utc_date_of_epoch
from skyledger.sinks.jdbc import append_new_keys_jdbc
from skyledger.sources.tables import read_stored, read_written
from skyledger.sources.topics import read_topic_stream

EMITTED = "emitted_at"
# Start of the last day, in epoch seconds: 2099-12-31.
LAST_DAY = 4102358400
WATERMARK = "1 minute"
WINDOW = "5 minutes"


def narrow_stream(records: DataFrame) -> DataFrame:
    """JSON-object records as aircraft, country, speed (JSON number) and event time."""
    return M.narrow_records(records).drop("topic", "partition", "offset")


def with_lateness(df: DataFrame, time_col: str = "event_time", delay: str = WATERMARK) -> DataFrame:
    """Bound lateness: rows older than the largest event time minus ``delay`` may be dropped.

    The watermark also tells stateful operators when they may forget a
    window or a key, which keeps their state bounded.
    """
    return df.withWatermark(time_col, delay)


def with_ingestion_time(df: DataFrame, clock=None) -> DataFrame:
    """Stamp one write time on every row of a write batch (``clock`` overrides it, as in tests)."""
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn("ingestion_time", stamp)


def windowed_country_stats(narrow: DataFrame, watermark: str = WATERMARK, size: str = WINDOW) -> DataFrame:
    """Per tumbling event-time window and country: count and mean speed, bounded by a watermark."""
    grouped = with_lateness(narrow, "event_time", watermark).groupBy(F.window("event_time", size).alias("w"), COUNTRY)
    return grouped.agg(F.count(F.lit(1)).alias("flight_count"), F.avg("velocity").alias("avg_velocity")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        COUNTRY,
        "flight_count",
        "avg_velocity",
    )


def country_totals(narrow: DataFrame) -> DataFrame:
    """Running per-country report count and speed statistics, kept in checkpointed state."""
    return narrow.groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.avg("velocity").alias("avg_velocity"),
        F.max("velocity").alias("max_velocity"),
    )


def run_id(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being handled; the same after a restart."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def _other_batches(run: str, batch_id: int) -> Column:
    """True for rows that another batch, or another query, stored."""
    return (F.col(RUN) != run) | (F.col(BATCH) != batch_id)


def _append_batches(path: str):
    """A foreachBatch handler that stores each batch's rows under its query's id and batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumns({EMITTED: F.unix_micros(F.current_timestamp()), RUN: F.lit(run_id(batch.sparkSession)),
                               BATCH: F.lit(batch_id).cast("long")})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN, BATCH)
            .parquet(path)
        )

    return handle


def emitted_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that update streams stored at ``path``, with their query, batch and time."""
    keys = [T.StructField(EMITTED, T.LongType()), T.StructField(RUN, T.StringType()), T.StructField(BATCH, T.LongType())]
    return read_written(spark, path, T.StructType(schema.fields + keys))


# Micro-batch interval of the live jobs (fan-out, map refresh).
LIVE_INTERVAL = "10 seconds"


@dataclass
class StreamRun:
    """Where a stream job keeps its checkpoint and writes its output, and how it triggers.

    The default drains what has arrived and stops (``availableNow``);
    ``StreamRun.live`` runs without end, one micro-batch per interval.
    """

    checkpoint: str
    output: str
    available_now: bool = True
    processing_time: str | None = None

    @classmethod
    def live(cls, checkpoint: str, output: str, interval: str = LIVE_INTERVAL) -> StreamRun:
        return cls(checkpoint=checkpoint, output=output, available_now=False, processing_time=interval)


def _trigger(writer, run: StreamRun):
    if run.available_now:
        return writer.trigger(availableNow=True)
    if run.processing_time:
        return writer.trigger(processingTime=run.processing_time)
    return writer


def run_updates(result: DataFrame, run: StreamRun, mode: str = "update"):
    """Start a query that stores every micro-batch's emitted rows under its batch id."""
    writer = result.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint)
    query = _trigger(writer.foreachBatch(_append_batches(run.output)), run).start()
    return query


def run_console(result: DataFrame, checkpoint: str, mode: str = "update", processing_time: str = LIVE_INTERVAL):
    """Print each micro-batch's changed rows on the console."""
    writer = (
        result.writeStream.outputMode(mode)
        .format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(processingTime=processing_time).start()


def start_window_stats_console(records: DataFrame, checkpoint: str, processing_time: str = LIVE_INTERVAL):
    """The windowed country statistics printed on the console, changed groups per micro-batch."""
    return run_console(windowed_country_stats(narrow_stream(records)), checkpoint, processing_time=processing_time)


def latest_rows(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Per key, the row emitted last: a stream's current result."""
    value_cols = [c for c in schema.names if c not in key]
    latest = emitted_rows(spark, path, schema).groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(EMITTED, BATCH)).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def stream_dedupe(classified: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Valid records with repeats of (icao24, time_position) dropped while the key is remembered.

    Keys are remembered until the watermark passes their event time, so the
    state stays bounded however long the stream runs.
    """
    valid = M.valid_states(classified).select(*STORED_KEY, "event_time")
    return with_lateness(valid, "event_time", watermark).dropDuplicatesWithinWatermark(STORED_KEY)


# Ingest: classify, quarantine, deduplicate, skip stored keys, append.


@dataclass
class IngestTables:
    """Folders of the ingest job.

    ``stored`` lists folders whose union is the stored table as it was;
    ``appended`` is where this job appends (partitioned by day of position,
    query and batch) and is part of the stored table too; ``sinks.appended``
    merges its files once a day is closed. ``classified`` keeps
    every record of every batch with its reason, split by status; its rejected
    side is the quarantine (see ``read_quarantine``).
    """

    stored: list[str]
    appended: str
    classified: str


# Stores those of a micro-batch's rows whose key is not stored yet. Takes the rows (one for
# each key), the days and times they lie in, the query's id and the batch id. Repeating it adds nothing.
AppendStep = Callable[[DataFrame, list[Row], str, int], None]


def position_day() -> Column:
    """UTC day of ``time_position``; times before 1970 or after 2099 share the first or the last day."""
    return utc_date_of_epoch(F.greatest(F.lit(0), F.least(F.col("time_position"), F.lit(LAST_DAY))))


def earlier_rows(appended: DataFrame, days: list[Row], run: str, batch_id: int) -> DataFrame:
    """Appended rows of all other batches on the given days; other days' folders are not read."""
    return appended.where(F.col(DAY).isin([d[DAY] for d in days]) & _other_batches(run, batch_id))


def _append_to_folder(rows: DataFrame, path: str, row_schema: T.StructType, stored: list[DataFrame],
                      days: list[Row], run: str, batch_id: int) -> None:
    """Append rows whose key neither ``stored`` nor another batch at ``path`` holds."""
    spark = rows.sparkSession
    bounds = (min(d["low"] for d in days), max(d["high"] for d in days)) if days else None
    earlier = earlier_rows(read_appended(spark, path, row_schema, [d[DAY] for d in days]), days, run, batch_id)
    for keys in [*stored, earlier]:
        rows = M.new_keys_only(rows, keys, bounds)
    # Files sorted by time_position give row-group statistics that let later
    # batches' key filters skip most of a day.
    (
        rows.select(*row_schema.names)
        .withColumns({DAY: position_day(), RUN: F.lit(run), BATCH: F.lit(batch_id).cast("long")})
        .sortWithinPartitions(DAY, "time_position", "icao24")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY, RUN, BATCH)
        .parquet(path)
    )


def append_to_folders(tables: IngestTables) -> AppendStep:
    """The stored table as Parquet folders, rows stamped with one ingestion time a batch."""

    def append(rows: DataFrame, days: list[Row], run: str, batch_id: int) -> None:
        stored = [read_stored(rows.sparkSession, path) for path in tables.stored]
        _append_to_folder(with_ingestion_time(rows), tables.appended, STORED_SCHEMA, stored, days, run, batch_id)

    return append


def append_to_database(url: str, table: str, columns: list[str] = STATE_COLUMNS, column_types: str | None = None,
                       properties: dict[str, str] | None = None) -> AppendStep:
    """The stored table as a database table with ``columns`` of the state fields and the ingestion time."""

    def append(rows: DataFrame, days: list[Row], run: str, batch_id: int) -> None:
        stamped = with_ingestion_time(rows.select(*columns))
        append_new_keys_jdbc(stamped, url, table, STORED_KEY, "time_position", column_types=column_types,
                             properties=properties)

    return append


def classify_batch(batch: DataFrame, batch_id: int, tables: IngestTables, run: str) -> tuple[DataFrame, list[Row]]:
    """Write every record of a micro-batch with its reason; returns the first valid record of each key.

    Rejected records land in the quarantine side of this batch's folder. The
    second value lists the days of the valid rows' positions with the smallest
    and largest time in each; there are at most as many as days from 1970 to 2099.
    """
    classified = M.classify_states(batch)
    staged = f"{tables.classified}/{RUN}={run}/{BATCH}={batch_id}"
    M.write_classified(classified, staged)
    valid = M.read_split(batch.sparkSession, staged, M.VALID, classified.schema)
    days = valid.groupBy(position_day().alias(DAY)).agg(F.min("time_position").alias("low"), F.max("time_position").alias("high"))
    keep = [c for c in STATE_COLUMNS if c not in STORED_KEY] + ["event_time", "topic"]
    return M.first_arrivals(valid, keep), days.collect()


def ingest_batch(batch: DataFrame, batch_id: int, tables: IngestTables, run: str = "batch",
                 append: AppendStep | None = None) -> None:
    """Classify one micro-batch and append its new keys to the stored table.

    ``append`` says how rows are stored; by default in the folders of ``tables``.
    A replay of the same batch of the same ``run`` leaves the same rows.
    """
    first, days = classify_batch(batch, batch_id, tables, run)
    (append or append_to_folders(tables))(first, days, run, batch_id)


def ingest_from_kafka(spark: SparkSession, bootstrap: str, topic: str, tables: IngestTables, run: StreamRun,
                      max_records_per_trigger: int | None = None, append: AppendStep | None = None):
    """Start the ingest on a Kafka subscription, with at most ``max_records_per_trigger`` records per micro-batch if given.

    Each micro-batch is one write batch with one ingestion time; restarting
    with the same checkpoint resumes after the last committed offsets.
    """
    records = read_topic_stream(spark, bootstrap, topic, "earliest", max_records_per_trigger)
    return start_ingest(records, tables, run, append)


def read_quarantine(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Every rejected record of the ingest so far, with its reason, query and batch id."""
    classified = spark.read.parquet(tables.classified)
    rejected = classified.where(F.col(M.STATUS) == M.REJECTED)
    return rejected.select(
        "topic", "partition", "offset", "timestamp", F.col(M.TEXT).alias("value"), M.REASON, RUN, BATCH
    )


def start_ingest(records: DataFrame, tables: IngestTables, run: StreamRun, append: AppendStep | None = None):
    """Start the ingest stream; each micro-batch goes through ``ingest_batch``."""
    writer = records.writeStream.option("checkpointLocation", run.checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, tables, run_id(df.sparkSession), append))
    return _trigger(writer, run).start()


def appended_rows(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Rows the ingest appended to the stored table: the 17 fields and ingestion time."""
    return read_appended(spark, tables.appended, STORED_SCHEMA).select(*STORED_SCHEMA.names)


# Fan-out: one micro-batch to the analytics table, dated Parquet and the stored table.


@dataclass
class FanOutTables:
    analytics: str
    by_date: str
    ingest: IngestTables


def fan_out_batch(batch: DataFrame, batch_id: int, tables: FanOutTables, run: str = "batch",
                  append: AppendStep | None = None) -> None:
    """Send one micro-batch of clean rows to every sink; a replay leaves the same rows."""
    spark = batch.sparkSession
    first, days = classify_batch(batch, batch_id, tables.ingest, run)
    first = first.persist()
    try:
        (append or append_to_folders(tables.ingest))(first, days, run, batch_id)
        rows = first.withColumn("position_source", F.col("position_source").cast("int")).withColumnRenamed("event_time", "fetch_time")
        _append_to_folder(rows, tables.analytics, HISTORY_SCHEMA, [], days, run, batch_id)
    finally:
        first.unpersist()
    written = read_appended(spark, tables.analytics, HISTORY_SCHEMA, [d[DAY] for d in days]).where((F.col(RUN) == run) & (F.col(BATCH) == batch_id))
    (
        written.drop(DAY)
        .withColumn("date", utc_date("fetch_time"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", RUN, BATCH)
        .parquet(tables.by_date)
    )


def analytics_rows(spark: SparkSession, tables: FanOutTables) -> DataFrame:
    """Rows of the analytics table: the 17 fields and the fetch time."""
    return read_appended(spark, tables.analytics, HISTORY_SCHEMA).select(*HISTORY_SCHEMA.names)


def start_fan_out(records: DataFrame, tables: FanOutTables, run: StreamRun, append: AppendStep | None = None):
    """Start the fan-out stream; each micro-batch goes through ``fan_out_batch``."""
    writer = records.writeStream.option("checkpointLocation", run.checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: fan_out_batch(df, batch_id, tables, run_id(df.sparkSession), append))
    return _trigger(writer, run).start()


# Live map: replace the marker table with each non-empty micro-batch's markers.


def refresh_markers(batch: DataFrame, batch_id: int, path: str, run: str = "batch") -> None:
    """Write this batch's markers as the new marker table, unless the batch brought none.

    Each batch writes its own version folder and then adds a line that names
    it. Earlier lines stay, so a reader finds a whole table at any moment.
    """
    spark = batch.sparkSession
    markers = K.map_markers(batch)
    version = f"{run}-{batch_id}"
    target = f"{path}/version={version}"
    markers.write.mode("overwrite").parquet(target)
    if spark.read.parquet(target).limit(1).count() == 0:
        return
    named = spark.createDataFrame([(version,)], "version string").withColumn("at", F.unix_micros(F.current_timestamp()))
    named.coalesce(1).write.mode("append").json(f"{path}/_current")


def current_markers(spark: SparkSession, path: str) -> DataFrame:
    """The marker table as the latest non-empty refresh left it."""
    pointer = _read_pointer(spark, f"{path}/_current")
    if pointer is None:
        return spark.createDataFrame([], "topic string, partition int, offset long, latitude double, "
                                         "longitude double, speed_band string, popup string")
    version = pointer.agg(F.max_by("version", "at")).first()[0]
    return spark.read.parquet(f"{path}/version={version}")


def _read_pointer(spark: SparkSession, path: str) -> DataFrame | None:
    """The version pointer of the marker table, or None before the first refresh."""
    try:
        return spark.read.schema("version string, at long").json(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def start_live_map(records: DataFrame, path: str, run: StreamRun):
    writer = records.writeStream.option("checkpointLocation", run.checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: refresh_markers(df, batch_id, path, run_id(df.sparkSession)))
    return _trigger(writer, run).start()


def start_closed_windows_to_parquet(records: DataFrame, run: StreamRun):
    """Append each five-minute country window to Parquet once the watermark closes it."""
    result = windowed_country_stats(narrow_stream(records))
    writer = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
    )
    return _trigger(writer, run).start()


def window_trace(records: DataFrame, run: StreamRun) -> DataFrame:
    """Replay records through the windowed statistics and trace each micro-batch.

    Returns every window row each micro-batch emitted (update mode), with
    that batch's input rows, the rows the watermark dropped as late and the
    watermark in force. Progress reports are one small row per micro-batch.
    """
    spark = records.sparkSession
    result = windowed_country_stats(narrow_stream(records))
    query = run_updates(result, run)
    # A query keeps only its latest reports, so they are gathered while it runs.
    reports = {}
    running = True
    while running:
        running = not query.awaitTermination(1)
        reports |= {p["batchId"]: p for p in query.recentProgress}
    if query.exception() is not None:
        raise query.exception()
    progress = []
    for p in reports.values():
        operators = p.get("stateOperators") or [{}]
        progress.append(
            (
                int(p["batchId"]),
                int(p.get("numInputRows", 0)),
                int(operators[0].get("numRowsDroppedByWatermark", 0)),
                (p.get("eventTime") or {}).get("watermark"),
            )
        )
    trace = spark.createDataFrame(progress, "batch_id long, input_rows long, dropped_late long, watermark string")
    emitted = emitted_rows(spark, run.output, result.schema)
    return emitted.join(trace, BATCH, "full").select(
        BATCH, "input_rows", "dropped_late", F.to_timestamp("watermark").alias("watermark"),
        "window_start", "window_end", COUNTRY, "flight_count", "avg_velocity",
    )
