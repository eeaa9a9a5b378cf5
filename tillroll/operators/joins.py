"""Join helpers for keys that may be NULL or very common.

A NULL key never matches, but a shuffled join still hashes every NULL-key row
to the same reducer; when a tenth or a third of a table has no customer, that
one task gets all of them. The left joins here therefore also join on a salt
that spreads those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``df LEFT JOIN other USING (key)`` with NULL-key rows spread over all reducers.

    The result has the columns of the plain join: ``key``, the rest of ``df``,
    then the rest of ``other``. Both sides are read once.
    """
    rest = [c for c in df.columns if c != key]
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rest) if rest else F.lit(0)).otherwise(0)
    # A plain 0 on the right would be folded away, and the salt with it.
    salted = other.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(1)).cast("bigint"))
    return df.withColumn("_salt", spread.cast("bigint")).join(salted, [key, "_salt"], "left").drop("_salt")


# A key carried by more than this share of a table's rows is "hot". At most
# 1 / HOT_SHARE keys can be hot, which bounds what is broadcast for them.
HOT_SHARE = 0.001


def hot_keys(table: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys of ``table`` holding more than ``share`` of its rows (at most ``1 / share`` of them).

    Counting is one aggregation over the key column alone, partial on the map
    side, so the hot keys themselves collapse to one row per partition.
    """
    total = table.agg(F.count(F.lit(1))).scalar()
    counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > total * F.lit(share)).select(key)


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small`` (one row per key) without sending hot keys through a shuffle.

    Rows of ``big`` with a hot key are joined map-side against a broadcast of
    the matching rows of ``small`` (at most one per hot key, so its size is
    bounded by the number of hot keys); all other rows take the ordinary
    shuffled join, where no key is hot any more. ``how`` is ``inner`` or
    ``left``; the columns are those of ``big.join(small, key, how)``.
    """
    hot = F.broadcast(hot)
    hot_small = F.broadcast(small.join(hot, key, "left_semi"))
    hot_rows = big.join(hot, key, "left_semi").join(hot_small, key, how)
    cold = big.join(hot, key, "left_anti")
    cold_rows = left_join_on_key(cold, small, key) if how == "left" else cold.join(small, key, how)
    return hot_rows.unionByName(cold_rows)
