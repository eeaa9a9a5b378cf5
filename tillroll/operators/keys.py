"""Dense key allocation for new rows, without a global sort on one task.

New rows get ``largest existing key + rank``, where the rank orders them by
their unique ``seq``. A plain ``row_number()`` over the whole set would move
every row into one partition. Instead the rows are range-partitioned by
``seq`` (Spark samples the bounds, so partitions stay even whatever the gaps
between ``seq`` values), numbered inside each partition, and shifted by the
row counts of the partitions before it: a table with one row per partition,
whose size is known before it is broadcast. The numbered rows are checkpointed
before counting, so the numbering does not change when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.positions import ordered_positions


def rank_by(df: DataFrame, order_col: str = "seq", out: str = "rank") -> DataFrame:
    """Add ``out``: 1, 2, ... in increasing ``order_col``, which must be unique and non-NULL."""
    positioned = ordered_positions(df, [F.asc(order_col)], out="_pos")
    return positioned.withColumn(out, (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def largest_key(table: DataFrame, key: str) -> Column:
    """The largest key of ``table`` (0 when it is empty), as a scalar subquery column."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("k")).scalar()


def smallest_key(table: DataFrame, key: str) -> Column:
    """The smallest key of ``table`` (NULL when it is empty), as a scalar subquery column."""
    return table.agg(F.min(key).alias("k")).scalar()


def allocate_keys(
    new_rows: DataFrame, table: DataFrame, key: str, order_col: str = "seq", floor: Column | None = None
) -> DataFrame:
    """Give each new row ``key = largest existing key + its rank by order_col``.

    ``floor`` raises the starting point, for keys handed out earlier and
    deleted since: keys are never given out twice.
    """
    ranked = rank_by(new_rows, order_col, "_rank")
    start = largest_key(table, key)
    if floor is not None:
        start = F.greatest(start, F.coalesce(floor, F.lit(0)).cast("bigint"))
    return ranked.withColumn(key, start + F.col("_rank")).drop("_rank")
