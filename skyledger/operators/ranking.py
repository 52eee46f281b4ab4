"""Global row numbering without funnelling every row into one task.

``row_number()`` over a window with no ``partitionBy`` moves the whole input
into a single task. Here the rows are range-partitioned on the order instead;
each task numbers its own slice, and a table of per-slice counts (one row per
partition, so its size is bounded by the partition count) gives each slice
its starting offset through a broadcast join.

The sliced rows are checkpointed to the shared folder before counting, so
the counts and the numbered rows come from one materialized placement (two
independent range shuffles could sample different bounds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import ensure_checkpoint_dir

_PART, _MID, _COUNT, _START = "_slice", "_slice_row_id", "_slice_rows", "_slice_start"


def number_rows(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows that tie on every order column get distinct, consecutive numbers in
    an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # Within a partition the id counts up from (partition << 33) in row order.
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ensure_checkpoint_dir(spark)
    sliced = sliced.checkpoint(eager=True)
    counts = sliced.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    starts = counts.select(
        _PART,
        (F.sum(_COUNT).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias(_START),
    ).fillna(0, subset=[_START])
    numbered = sliced.join(F.broadcast(starts), _PART).withColumn(
        name,
        (F.col(_START) + F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33) + 1).cast("int"),
    )
    return numbered.drop(_PART, _MID, _START)
