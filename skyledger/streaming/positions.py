"""Streaming jobs over the state topic that publish or keep positions.

* the current position of every aircraft, as a table that outlives the job
* messages for the map topic
* each cleaned state once, for the topic of processed flights
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import messages as M
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.geo import has_place
from skyledger.schemas import STATE_COLUMNS, TOPIC_RECORD_SCHEMA
from skyledger.session import written
from skyledger.sinks.copies import TableCopy
from skyledger.sinks.messages import encode_json
from skyledger.streaming.jobs import (DAY, IngestTables, StreamRun, _append_to_folder, _trigger, classify_batch, read_appended, run_id,
                                      BATCH, RUN)

# Newest position first, then first to arrive.
_ORDER = ["newest", *M.ARRIVAL_ORDER]
_SHOWN = ["callsign", "origin_country", "time_position", "latitude", "longitude", "baro_altitude", "on_ground", "velocity", "true_track"]
CURRENT_SCHEMA = T.StructType([T.StructField("icao24", T.StringType()), T.StructField("newest", T.LongType()),
                               *(TOPIC_RECORD_SCHEMA[c] for c in M.ARRIVAL_ORDER),
                               *(T.StructField(n, t) for n, t in [("callsign", T.StringType()), ("origin_country", T.StringType()),
                                 ("time_position", T.LongType()), *((c, T.DoubleType()) for c in _SHOWN[3:6]), ("on_ground", T.BooleanType()),
                                 *((c, T.DoubleType()) for c in _SHOWN[7:])])])


def positioned_states(records: DataFrame) -> DataFrame:
    """Valid state records with a usable position, converted as the stored table has them."""
    return M.valid_states(M.classify_states(records)).where(has_place())


def current_positions(spark: SparkSession, path: str, buckets: int = 16) -> TableCopy:
    """The table of current positions at ``path``."""
    return TableCopy(spark, path, ["icao24"], CURRENT_SCHEMA, buckets)


def refresh_positions(batch: DataFrame, path: str) -> None:
    """Bring the positions at ``path`` up to date with a micro-batch.

    A record counts only if its position is newer than the one that the table has, or
    as new and earlier to arrive. So late, repeated and replayed records change nothing.
    """
    newest = lambda df: first_per_key(df, ["icao24"], _ORDER, _SHOWN)
    arrived = written(newest(positioned_states(batch).withColumn("newest", -F.col("time_position"))), "arrived-positions")
    copy = current_positions(batch.sparkSession, path)
    touched = [r["b"] for r in arrived.select(copy.bucket().alias("b")).distinct().collect()]
    copy.change(sorted(touched), lambda current: newest(current.unionByName(arrived)))


def start_current_positions(records: DataFrame, run: StreamRun):
    """Keep the positions at ``run.output`` current; a restart with the same checkpoint goes on where it stopped."""
    writer = records.writeStream.option("checkpointLocation", run.checkpoint)
    return _trigger(writer.foreachBatch(lambda batch, _: refresh_positions(batch, run.output)), run).start()


def map_messages(records: DataFrame) -> DataFrame:
    """A message for the map topic from every positioned state record: ``value`` and the record's coordinates.

    Keys without a value are left out, as the map has defaults for missing keys only.
    """
    shown = F.struct("callsign", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("velocity").alias("speed"),
                     F.col("baro_altitude").alias("alt"))
    return positioned_states(records).select("topic", "partition", "offset", F.to_json(shown).alias("value"))


def start_landed_topic(values: DataFrame, run: StreamRun):
    """Land a stream of messages as files at ``run.output``, each once; ``sinks.messages.write_topic_stream`` publishes to Kafka."""
    writer = values.writeStream.format("parquet").option("path", run.output).option("checkpointLocation", run.checkpoint)
    return _trigger(writer, run).start()


PROCESSED_SCHEMA = T.StructType([*(TOPIC_RECORD_SCHEMA[c] for c in ("topic", "partition", "offset")), T.StructField("value", T.StringType()),
                                 T.StructField("icao24", T.StringType()), T.StructField("time_position", T.LongType())])


def publish_processed_batch(batch: DataFrame, batch_id: int, published: str, classified: str, run: str,
                            publish: Callable[[DataFrame], None] | None = None) -> None:
    """Publish the first record of each (icao24, time_position) that no other batch has published.

    What was published is kept at ``published``, by day of position, so a batch looks only
    into its own days. ``publish`` gets the batch's new messages, again if the batch is replayed.
    """
    spark = batch.sparkSession
    first, days = classify_batch(batch, batch_id, IngestTables(stored=[], appended=published, classified=classified), run)
    rows = first.withColumn("fetch_time", F.unix_seconds("event_time"))
    rows = rows.withColumn("value", encode_json([*STATE_COLUMNS, "fetch_time"]))
    _append_to_folder(rows, published, PROCESSED_SCHEMA, [], days, run, batch_id)
    if publish:
        new = read_appended(spark, published, PROCESSED_SCHEMA, [d[DAY] for d in days]).where((F.col(RUN) == run) & (F.col(BATCH) == batch_id))
        publish(new.select("value"))


def start_processed_flights(records: DataFrame, run: StreamRun, publish: Callable[[DataFrame], None] | None = None):
    """Publish every cleaned state once; messages are kept at ``run.output`` and passed to ``publish``, if given."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_processed_batch(batch, batch_id, f"{run.output}/published", f"{run.output}/classified", run_id(batch.sparkSession), publish)

    return _trigger(records.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(handle), run).start()


def processed_flights(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All messages published so far, with the coordinates of the records they come from."""
    return read_appended(spark, f"{run.output}/published", PROCESSED_SCHEMA).select("topic", "partition", "offset", "value")
