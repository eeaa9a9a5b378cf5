"""Applying the edits of all five directories at once, with their delete policies.

Categories, customers and shippers refuse to delete a row still referenced
(by products, orders and products respectively). Storages cascade to their
products, but a storage holding a product that is on an order line is
refused. Stores cascade to their orders and those orders' lines.

All edits take effect in one order, so a delete can make room for a later one in
another directory: once a store is gone with its orders, their customers may go
too. Only deletes of stores and storages take other rows along, and stores are never refused. The
directories are therefore applied one after the other: stores first, then storages, then
those that wait for them. Each passes on at which ``seq`` the rows it took went.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cascade import delete_stores_cascade
from tillroll.operators.changes import DIRECTORY_COLUMNS, DIRECTORY_KEYS, MAX_SEQ, Applied, apply_directory
from tillroll.operators.joins import left_join_on_key
from tillroll.sources.tables import RetailTables


@dataclass(frozen=True)
class DirectoryResult:
    db: RetailTables
    outcomes: DataFrame


def gone_with(applied: Applied, children: DataFrame, key: str) -> DataFrame:
    """``children`` with ``gone``: the ``seq`` at which their parent was deleted, NULL if they stay."""
    deleted = applied.outcomes.where(F.col("outcome") == "deleted").select(key, F.col("seq").alias("gone"))
    return left_join_on_key(children, deleted, key)


def references(children: DataFrame, key: str) -> DataFrame:
    """The keys that ``children`` refer to, each with the ``seq`` at which the last of them goes."""
    last = F.max(F.coalesce(F.col("gone"), F.lit(MAX_SEQ)))
    return children.where(F.col(key).isNotNull()).groupBy(key).agg(last.alias("gone"))


def apply_directory_changes(db: RetailTables, directory_changes: DataFrame) -> DirectoryResult:
    """New tables after all directory edits, and one outcome row per change."""
    applied = {}

    def apply(target: str, blocking: DataFrame | None = None) -> Applied:
        applied[target] = apply_directory(db.table(target), target, directory_changes, blocking)
        return applied[target]

    orders = gone_with(apply("stores"), db.shop_orders.select("order_id", "customer_id", "store_id"), "store_id")
    lines = left_join_on_key(db.order_items.select("order_id", "product_id"), orders.select("order_id", "gone"), "order_id")
    stored = db.products.select("product_id", "storage_id").join(references(lines, "product_id"), "product_id")
    products = db.products.select("category_id", "shipper_id", "storage_id")
    products = gone_with(apply("storages", references(stored, "storage_id")), products, "storage_id")
    apply("categories", references(products, "category_id"))
    apply("shippers", references(products, "shipper_id"))
    apply("customers", references(orders, "customer_id"))

    deleted = lambda target: applied[target].outcomes.where(F.col("outcome") == "deleted").select(DIRECTORY_KEYS[target])
    cascaded = delete_stores_cascade(db, deleted("stores")).db
    tables = {target: result.table for target, result in applied.items()}
    tables["products"] = db.products.join(deleted("storages"), "storage_id", "left_anti").select(*db.products.columns)
    outcomes = [
        result.outcomes.select("seq", F.lit(target).alias("target"), "op", F.col(DIRECTORY_KEYS[target]).alias("row_key"), "outcome", "reason")
        for target, result in applied.items()
    ]
    return DirectoryResult(cascaded.with_tables(**tables), reduce(DataFrame.unionByName, outcomes))


def directory_rows(db: RetailTables) -> DataFrame:
    """All rows of the five directories as ``table_name``, ``row_key``, ``label`` and ``detail``."""
    parts = []
    for target, columns in DIRECTORY_COLUMNS.items():
        fields = {source: F.col(column) for column, source in columns.items()}
        named = [fields.get(name, F.lit(None)).cast("string").alias(name) for name in ("label", "detail")]
        parts.append(db.table(target).select(F.lit(target).alias("table_name"), F.col(DIRECTORY_KEYS[target]).alias("row_key"), *named))
    return reduce(DataFrame.unionByName, parts)
