"""Global row positions in a given order, computed without a single-partition sort.

Rows are range-partitioned on the order (Spark samples the bounds, so the
partitions come out even), sorted within each partition and numbered there;
a row's position is its number plus the row count of all partitions before
it. The counts form a table with one row per partition, a size known before
it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` dealt into ranges of the given order: ``_part`` counts up with it.

    Range bounds are sampled, so the tagged rows are checkpointed to the
    cluster's checkpoint folder, which keeps them where they are if a task is retried.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def running_sum(df: DataFrame, order: list[Column], value: str, before: str, whole: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all rows that come first in a total order, and ``whole``, that over all rows.

    Only one row per range is summed in a single task.
    """
    ranges = in_ranges(df, order)
    sums = ranges.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"), F.sum("_sum").over(Window.partitionBy()).alias(whole))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of ``ranges``: a size bound known before the join.
    summed = ranges.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(F.broadcast(offsets), "_part")
    return summed.withColumn(before, F.col("_offset") + F.col("_within")).drop("_part", "_offset", "_within")


def ordered_positions(df: DataFrame, order: list[Column], out: str = "_pos") -> DataFrame:
    """Add ``out``: 0, 1, ... in the given order, which must be total (end it with a unique key).

    The rows are range-partitioned and sorted within partitions; a row's
    position is the row count of all earlier partitions plus its index in its
    own. Range bounds are sampled, so the tagged rows are checkpointed to the
    cluster's checkpoint folder before counting, which keeps counts and rows
    consistent if a task is retried.
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of ``tagged``: a size bound known before the join.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
