"""Tables that streams append to in small files, and the merging of those files.

Every micro-batch appends to one folder for each day that it touches, under the
stream's id and the batch's number. ``merge_closed_days`` writes the rows of a closed
day again as few large files and then commits, for each stream, the last batch they
hold. Readers take those files and the batches after them, so they see every row
exactly once at any moment: before the commit, after it, and if a merge is aborted.
Streams may append meanwhile, also to a day that is being merged.

Nothing is deleted. Folders of merged batches stay until your own retention clears
them, which must leave time for queries that began before the merge.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.tables import read_written

BATCH = "batch_id"
RUN = "run_id"
# UTC day of a row's position time, by which appended rows are partitioned.
DAY = "position_day"
ROWS_PER_FILE = 500_000

# Spark leaves out folders with a leading underscore when it lists their parent.
_MERGED = "_merged"
_COMMITS = "_merges"
_COMMIT = T.StructType([T.StructField("version", T.LongType()), T.StructField("day", T.DateType()), T.StructField("merge", T.StringType()),
                        T.StructField("through", T.MapType(T.StringType(), T.LongType()))])


def _merges(spark: SparkSession, path: str, days: list[dt.date] | None) -> dict:
    """The newest commit of each merged day: the folder of its files and the last batch of each stream in them."""
    commits = read_written(spark, f"{path}/{_COMMITS}", _COMMIT, "json")
    if days is not None:
        commits = commits.where(F.col("day").isin(days))
    newest = commits.groupBy("day").agg(F.max_by(F.struct("version", "merge", "through"), "version").alias("c"))
    return {r["day"]: r["c"] for r in newest.collect()}


def _after(merges: dict, day: str) -> Column:
    """True for batches that the merged files of their day do not hold; decided by folder, before any file is read."""
    through = {f"{d} {run}": last for d, commit in merges.items() for run, last in commit["through"].items()}
    if not through:
        return F.lit(True)
    marks = F.map_from_arrays(F.lit(list(through)), F.lit(list(through.values())))
    last = F.try_element_at(marks, F.concat_ws(" ", F.col(day).cast("string"), RUN))
    return F.coalesce(F.col(BATCH) > last, F.lit(True))


def _small_files(spark: SparkSession, path: str, schema: T.StructType, merges: dict, days: list[dt.date] | None, day: str) -> DataFrame:
    # The pattern keeps Spark from listing the files of other days.
    wanted = path if days is None else f"{path}/{day}={{{','.join(map(str, days))}}}"
    return read_written(spark, wanted, schema, basePath=path).where(_after(merges, day))


def _merged_files(spark: SparkSession, path: str, schema: T.StructType, merges: dict, day: str) -> DataFrame:
    folders = [f"{path}/{_MERGED}/merge={commit['merge']}/{day}={d}" for d, commit in merges.items()]
    with_merge = T.StructType([*schema, T.StructField("merge", T.StringType())])
    return spark.read.schema(with_merge).option("basePath", f"{path}/{_MERGED}").parquet(*folders).drop("merge")


def _with_keys(row_schema: T.StructType, day: str) -> T.StructType:
    return T.StructType([*row_schema, T.StructField(day, T.DateType()), T.StructField(RUN, T.StringType()), T.StructField(BATCH, T.LongType())])


def read_appended(spark: SparkSession, path: str, row_schema: T.StructType, days: list[dt.date] | None = None, day: str = DAY) -> DataFrame:
    """Rows appended at ``path`` with their day, stream and batch; none before the first append.

    With ``days``, only the folders of these days are listed and read.
    """
    schema = _with_keys(row_schema, day)
    if days == []:
        return spark.createDataFrame([], schema)
    merges = _merges(spark, path, days)
    rows = _small_files(spark, path, schema, merges, days, day)
    return rows.unionByName(_merged_files(spark, path, schema, merges, day)) if merges else rows


def merge_closed_days(spark: SparkSession, path: str, row_schema: T.StructType, before: dt.date | None = None, day: str = DAY,
                      rows_per_file: int = ROWS_PER_FILE) -> list[dt.date]:
    """Merge the small files of the days before ``before`` (by default all but the latest); returns the days merged.

    A day gets one file for every started ``rows_per_file`` rows. Left as they are: days
    without new batches, and the newest batch of each stream, which may still be under way
    or be replayed. Run one merge of a table at a time.
    """
    schema = _with_keys(row_schema, day)
    merges = _merges(spark, path, None)
    small = _small_files(spark, path, schema, merges, None, day)
    if before is None:
        before = small.agg(F.max(day)).first()[0]
    batches = small.groupBy(day, RUN, BATCH).agg(F.count(F.lit(1)).alias("rows"))
    newest = batches.groupBy(RUN).agg(F.max(BATCH).alias("newest"))
    finished = batches.join(newest, RUN).where((F.col(BATCH) < F.col("newest")) & (F.col(day) < F.lit(before)))
    found = finished.groupBy(day, RUN).agg(F.max(BATCH).alias("last"), F.sum("rows").alias("rows")).collect()
    if not found:
        return []

    # What the merged files of each day will hold: its earlier merge and the finished batches.
    following = {d: {**(merges[d]["through"] if d in merges else {}), **{r[RUN]: r["last"] for r in found if r[day] == d}}
                 for d in sorted({r[day] for r in found})}
    earlier = {d: merges[d] for d in following if d in merges}
    rows = small.where(F.col(day).isin(list(following)) & ~_after({d: {"through": t} for d, t in following.items()}, day))
    counts = {d: sum(r["rows"] for r in found if r[day] == d) for d in following}
    if earlier:
        merged = _merged_files(spark, path, schema, earlier, day)
        rows = rows.unionByName(merged)
        for r in merged.groupBy(day).count().collect():
            counts[r[day]] += r["count"]

    # One task writes one file: files are numbered through all days.
    first, files = {}, 0
    for d, n in counts.items():
        first[d] = files
        files += -(-n // rows_per_file)
    sizes = spark.createDataFrame([(d, first[d], -(-n // rows_per_file)) for d, n in counts.items()], f"{day} date, first int, files int")
    number = F.col("first") + F.pmod(F.xxhash64(*row_schema.names), F.col("files")).cast("int")
    merge = uuid.uuid4().hex
    (
        rows.join(F.broadcast(sizes), day)
        .repartitionById(files, number)
        .select(*schema.names)
        .sortWithinPartitions(day, *[c for c in ("time_position", "icao24") if c in row_schema.names])
        .write.partitionBy(day)
        .parquet(f"{path}/{_MERGED}/merge={merge}")
    )
    version = max((c["version"] for c in merges.values()), default=0) + 1
    commits = spark.createDataFrame([(version, d, merge, through) for d, through in following.items()], _COMMIT)
    commits.coalesce(1).write.mode("append").json(f"{path}/{_COMMITS}")
    return list(following)
