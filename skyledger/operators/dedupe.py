"""Keeping one row per key.

``first_per_key`` is a grouped ``min`` over a struct whose leading fields are
the ordering. It is an ordinary aggregate, so each task first reduces its own
rows to one per key (partial aggregation) and only those cross the shuffle:
a key repeated a billion times, such as a parked transponder's stale
position, costs one row per task, not a billion-row sort in one task as a
``row_number()`` window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = "_first"


def first_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str],
                  only_where: str | None = None) -> DataFrame:
    """One row per ``key``: the row smallest in ``order``, with ``order`` and ``keep`` columns.

    Order columns must not be null. Rows that tie on every order column are
    broken by the ``keep`` columns, so the result is deterministic. With
    ``only_where`` (a boolean column name) only those rows compete; the test
    runs inside the aggregate, on the column as computed once below it.
    """
    carried = order + [c for c in keep if c not in order]
    staged = df.select(*key, F.struct(*[F.col(c) for c in carried]).alias(_FIRST),
                       *([F.col(only_where).alias("_competes")] if only_where else []))
    if only_where:
        first = F.expr(f"min({_FIRST}) FILTER (WHERE _competes)").alias(_FIRST)
    else:
        first = F.min(_FIRST).alias(_FIRST)
    kept = staged.groupBy(*key).agg(first)
    if only_where:
        kept = kept.where(F.col(_FIRST).isNotNull())
    return kept.select(*key, *[F.col(f"{_FIRST}.{c}").alias(c) for c in carried])
