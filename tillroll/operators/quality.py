"""Data-quality reports over the raw extracts: repeated deliveries, orphan keys, cheap distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import KEYS, RELATIONSHIPS
from tillroll.sources.tables import RetailTables

# Relative standard deviation asked of the HyperLogLog++ sketches: about 1%,
# so that every estimate stays well within 5% of the exact count.
APPROX_RSD = 0.01
# log2 of the registers of a per-product sketch: a standard error under 1%.
SKETCH_BITS = 14


def dedupe_order_items(order_items: DataFrame) -> DataFrame:
    """One row per ``item_id`` with the line's values and how many copies were delivered.

    Copies are identical, so any copy's values will do; the grouping is one
    shuffle by ``item_id`` after map-side partial aggregation.
    """
    return order_items.groupBy("item_id").agg(
        F.any_value("quantity").alias("quantity"),
        F.any_value("product_id").alias("product_id"),
        F.any_value("order_id").alias("order_id"),
        F.count(F.lit(1)).alias("copies_seen"),
    )


def _values_per_key(db: RetailTables, child: str) -> DataFrame:
    """``column``, ``value`` and row count ``n`` for every value of every foreign key of ``child``, from one pass over it."""
    df, columns = db.table(child), [rel.column for rel in RELATIONSHIPS if rel.child == child]
    df = df.dropDuplicates(["item_id"]) if child == "order_items" else df
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    return df.select(keys.alias("k")).groupBy("k.column", "k.value").agg(F.count(F.lit(1)).alias("n"))


def orphan_keys_report(db: RetailTables) -> DataFrame:
    """Per foreign key: child rows, NULL keys, dangling keys and distinct dangling values.

    Children are first counted per key value (partial aggregation collapses a
    hot key to one row per partition), and only those per-value counts are
    joined with the parent keys, so no join sees the skew of the fact tables.
    """
    parts = []
    counted = {child: _values_per_key(db, child).checkpoint() for child in {rel.child for rel in RELATIONSHIPS}}
    for rel in RELATIONSHIPS:
        per_value = counted[rel.child].where(F.col("column") == rel.column).select("value", "n")
        parents = db.table(rel.parent).select(F.col(KEYS[rel.parent]).alias("value")).withColumn(
            "_parent", F.lit(True)
        )
        joined = per_value.join(parents, "value", "left")
        dangling = F.col("value").isNotNull() & F.col("_parent").isNull()
        parts.append(
            joined.agg(
                F.lit(rel.name).alias("relationship"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
                    "null_keys"
                ),
                F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_keys"),
                F.count(F.when(dangling, F.lit(1))).cast("bigint").alias("distinct_dangling"),
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("relationship")


def approx_orders_per_product(order_items: DataFrame) -> DataFrame:
    """Per product id on the lines: exact distinct lines and an estimate of distinct orders.

    Copies are dropped first (one shuffle by ``item_id``, which no product's
    skew reaches). Then each product has one sketch of its order ids, merged
    map-side: it stays small for a product with few orders and never exceeds
    ``2 ** SKETCH_BITS`` registers, so no (product, order) pairs are shuffled.
    """
    lines = order_items.where(F.col("product_id").isNotNull()).groupBy("item_id", "product_id").agg(
        F.any_value("order_id").alias("order_id")
    )
    sketches = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("exact_lines"), F.hll_sketch_agg("order_id", SKETCH_BITS).alias("_orders")
    )
    estimate = F.coalesce(F.hll_sketch_estimate("_orders"), F.lit(0)).cast("bigint")
    return sketches.select("product_id", "exact_lines", estimate.alias("orders_estimate")).orderBy("product_id")


def approx_customers_per_store(shop_orders: DataFrame) -> DataFrame:
    """Per store id on the orders: the number of orders and an estimate of distinct customers."""
    return (
        shop_orders.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", APPROX_RSD).alias("customers_estimate"),
        )
        .orderBy("store_id")
    )
