"""Kafka option builders (no broker needed) and the landed-record views."""

from __future__ import annotations

import json

from skyledger.schemas import WRITE_BATCH_ROWS
from skyledger.sources import topics


def test_stream_options_cap_and_resume_from_earliest():
    options = topics.kafka_stream_options("broker:9092", "adsb.states", max_records_per_trigger=WRITE_BATCH_ROWS,
                                          min_partitions=32)
    assert options["subscribe"] == "adsb.states"
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "100"
    assert options["minPartitions"] == "32"
    assert "failOnDataLoss" not in options


def test_range_options_name_every_partition():
    options = topics.kafka_range_options("broker:9092", "adsb.states", {0: 10, 1: 20}, {0: 110, 1: 120})
    assert json.loads(options["startingOffsets"]) == {"adsb.states": {"0": 10, "1": 20}}
    assert json.loads(options["endingOffsets"]) == {"adsb.states": {"0": 110, "1": 120}}


def test_metadata_and_partition_summary(spark, sf01):
    from skyledger.sources.tables import read_topic_table

    records = read_topic_table(spark, sf01, "state_messages")
    meta = topics.record_metadata(records)
    assert dict(meta.dtypes)["value"] == "string" and dict(meta.dtypes)["key"] == "string"
    summary = {r.partition: r.records for r in topics.partition_summary(records).collect()}
    assert sum(summary.values()) == records.count()
