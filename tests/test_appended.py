"""Small files of a stream's table: merged once their day is closed, with every row readable exactly once throughout."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import STORED_SCHEMA, TOPIC_RECORD_SCHEMA
from skyledger.sinks import appended
from skyledger.streaming import jobs

DAY_1, DAY_2, DAY_3 = (1780272000 + 86400 * i for i in range(3))  # 1 to 3 June 2026


def _files(path):
    return {(str(f), f.stat().st_mtime_ns) for f in Path(path).rglob("*.parquet")}


@pytest.fixture
def ingest(spark, tmp_path):
    """A function that ingests one batch of made-up messages, and the folder of the table."""
    tables = jobs.IngestTables(stored=[], appended=str(tmp_path / "appended"), classified=str(tmp_path / "classified"))

    def add(number, times, run="a"):
        rows = [("t", 0, i, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), None, json.dumps({"icao24": "abc123", "time_position": t}).encode())
                for i, t in enumerate(times)]
        jobs.ingest_batch(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), number, tables, run)

    return add, tables.appended


def _times(spark, path, **options):
    return sorted(r.time_position for r in appended.read_appended(spark, path, STORED_SCHEMA, **options).collect())


def test_merging_while_ingest_goes_on(spark, ingest):
    add, path = ingest
    assert appended.merge_closed_days(spark, path, STORED_SCHEMA) == []  # before the first append
    batches = [[DAY_1, DAY_1 + 1, DAY_2], [DAY_1 + 2, DAY_2 + 1], [DAY_2 + 2, DAY_3], [DAY_1 + 3, DAY_3 + 1]]
    for number, times in enumerate(batches):
        add(number, times)
    every = sorted(sum(batches, []))
    merged = appended.merge_closed_days(spark, path, STORED_SCHEMA, rows_per_file=2)
    assert merged == [dt.date(2026, 6, 1), dt.date(2026, 6, 2)]
    assert _times(spark, path) == every
    files = appended.read_appended(spark, path, STORED_SCHEMA).select("time_position", F.input_file_name().alias("file")).collect()
    assert len({r.file for r in files if DAY_2 <= r.time_position < DAY_3}) <= 2
    assert all(("_merged" in r.file) == (r.time_position < DAY_3 and r.time_position != DAY_1 + 3) for r in files)  # batch 3 may be replayed

    before = _files(path)
    assert appended.merge_closed_days(spark, path, STORED_SCHEMA) == [] and _files(path) == before

    add(3, batches[3])  # replays of a batch that is not merged and of one that is
    add(0, batches[0])
    assert _times(spark, path) == every
    add(4, [DAY_1, DAY_1 + 4])  # one key is stored in a merged file, the other is late
    add(0, [DAY_1 + 5, DAY_2 + 1], run="b")  # another stream, which counts from 0 again
    every = sorted(every + [DAY_1 + 4, DAY_1 + 5])
    assert _times(spark, path) == every
    assert appended.merge_closed_days(spark, path, STORED_SCHEMA) == [dt.date(2026, 6, 1)]
    assert _times(spark, path) == every
    assert _times(spark, path, days=[dt.date(2026, 6, 2), dt.date(2026, 7, 1)]) == [DAY_2, DAY_2 + 1, DAY_2 + 2]


def test_an_aborted_merge_changes_nothing(spark, ingest, monkeypatch):
    add, path = ingest
    for number, time in enumerate([DAY_1, DAY_1 + 1, DAY_2]):
        add(number, [time])

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:  # stopped after its files are written, before they are committed
        patch.setattr("pyspark.sql.DataFrameWriter.json", stop)
        with pytest.raises(Stopped):
            appended.merge_closed_days(spark, path, STORED_SCHEMA)
    assert list(Path(path).glob("_merged/*/*/*.parquet"))
    assert _times(spark, path) == [DAY_1, DAY_1 + 1, DAY_2]
    assert appended.merge_closed_days(spark, path, STORED_SCHEMA) == [dt.date(2026, 6, 1)]
    assert _times(spark, path) == [DAY_1, DAY_1 + 1, DAY_2]


def test_a_batch_lists_only_the_folders_of_its_days(spark, ingest):
    add, path = ingest
    add(0, [DAY_1, DAY_2, DAY_3])
    one = appended.read_appended(spark, path, STORED_SCHEMA, [dt.date(2026, 6, 2)])
    assert len(one.inputFiles()) == 1 and "position_day=2026-06-02" in one.inputFiles()[0]
