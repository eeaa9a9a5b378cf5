"""Cascading deletes down the key graph: stores -> orders -> lines, storages -> products.

Each cascade is a chain of semi-joins that finds the doomed rows level by
level, then one anti-join per table removes them. Nothing is replayed per
row, and the doomed keys of one level never pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import KEYS, RELATIONSHIPS
from tillroll.sources.tables import RetailTables


@dataclass(frozen=True)
class Cascade:
    """The surviving tables and one row per removed (or blocked) row."""

    db: RetailTables
    removed: DataFrame


def delete_keys(changes: DataFrame, key_col: str, target: str | None = None) -> DataFrame:
    """Distinct non-NULL keys named by delete changes (of one directory when ``target`` is given)."""
    rows = changes.where((F.col("op") == "delete") & F.col(key_col).isNotNull())
    if target is not None:
        rows = rows.where(F.col("target") == target)
    return rows.select(key_col).distinct()


def _removed(df: DataFrame, table: str, key: str, outcome: str | None = None) -> DataFrame:
    cols = [F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key")]
    if outcome is not None:
        cols.append(F.lit(outcome).alias("outcome"))
    return df.select(*cols)


def delete_orders_cascade(db: RetailTables, order_ids: DataFrame) -> Cascade:
    """Delete orders and every line of those order ids, whether or not the order exists."""
    keys = order_ids.toDF("order_id")
    orders_gone = db.shop_orders.join(keys, "order_id", "left_semi")
    lines_gone = db.order_items.join(keys, "order_id", "left_semi").select("item_id").distinct()
    removed = _removed(orders_gone, "shop_orders", "order_id").unionByName(
        _removed(lines_gone, "order_items", "item_id")
    )
    new_db = db.with_tables(
        shop_orders=db.shop_orders.join(keys, "order_id", "left_anti"),
        order_items=db.order_items.join(keys, "order_id", "left_anti").select(*db.order_items.columns),
    )
    return Cascade(new_db, removed)


def delete_stores_cascade(db: RetailTables, store_ids: DataFrame) -> Cascade:
    """Delete stores, the orders that carry those store ids, and those orders' lines."""
    keys = store_ids.toDF("store_id")
    stores_gone = db.stores.join(keys, "store_id", "left_semi")
    order_keys = db.shop_orders.join(keys, "store_id", "left_semi").select("order_id")
    orders = delete_orders_cascade(db, order_keys)
    removed = _removed(stores_gone, "stores", "store_id").unionByName(orders.removed)
    new_db = orders.db.with_tables(stores=db.stores.join(keys, "store_id", "left_anti"))
    return Cascade(new_db, removed)


def blocked_storages(db: RetailTables, storage_ids: DataFrame) -> DataFrame:
    """Storage keys holding a product that is on some order line.

    The products on lines are reduced to distinct ids first (map-side, so the
    hot product collapses to one row per partition) before any join.
    """
    keys = storage_ids.toDF("storage_id")
    products = db.products.join(keys, "storage_id", "left_semi").select("product_id", "storage_id")
    sold = db.order_items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    on_lines = products.join(sold, "product_id", "left_semi")
    return on_lines.select("storage_id").distinct()


def delete_storages_cascade(db: RetailTables, storage_ids: DataFrame) -> Cascade:
    """Delete storages with their products, unless one of those products is on an order line.

    A blocked key deletes nothing and is reported with outcome ``blocked``.
    """
    keys = storage_ids.toDF("storage_id").distinct()
    blocked = blocked_storages(db, keys)
    free = keys.join(blocked, "storage_id", "left_anti")
    storages_gone = db.storages.join(free, "storage_id", "left_semi")
    products_gone = db.products.join(free, "storage_id", "left_semi")
    removed = (
        _removed(storages_gone, "storages", "storage_id", "deleted")
        .unionByName(_removed(products_gone, "products", "product_id", "deleted"))
        .unionByName(_removed(blocked, "storages", "storage_id", "blocked"))
    )
    new_db = db.with_tables(
        storages=db.storages.join(free, "storage_id", "left_anti"),
        products=db.products.join(free, "storage_id", "left_anti").select(*db.products.columns),
    )
    return Cascade(new_db, removed)


# What deleting a parent row does to the child rows that refer to it, per
# foreign key: the child rows go too ("cascade"), or the parent stays ("restrict").
DEFAULT_POLICIES: dict[str, str] = {
    "order_items.order_id": "cascade",
    "shop_orders.store_id": "cascade",
    "products.storage_id": "cascade",
    "order_items.product_id": "restrict",
    "shop_orders.customer_id": "restrict",
    "products.category_id": "restrict",
    "products.shipper_id": "restrict",
}


def _children_of(table: str):
    return [rel for rel in RELATIONSHIPS if rel.parent == table]


def blocked_keys(db: RetailTables, table: str, keys: DataFrame, policies: dict[str, str]) -> DataFrame:
    """Keys of ``table`` among ``keys`` whose deletion some restricting child row forbids.

    A restricting relationship blocks a key with any child row on it; a
    cascading one blocks it when one of the child rows it would take is itself
    blocked further down. Each level is a semi-join, so nothing is collected.
    """
    key = KEYS[table]
    keys = keys.toDF(key)
    parts = []
    for rel in _children_of(table):
        refs = db.table(rel.child).join(keys.withColumnRenamed(key, rel.column), rel.column, "left_semi")
        if policies.get(rel.name, "restrict") == "restrict":
            parts.append(refs.select(F.col(rel.column).alias(key)))
        else:
            child_key = KEYS[rel.child]
            pairs = refs.select(child_key, rel.column)
            below = blocked_keys(db, rel.child, pairs.select(child_key).distinct(), policies)
            parts.append(pairs.join(below, child_key, "left_semi").select(F.col(rel.column).alias(key)))
    if not parts:
        return keys.where(F.lit(False))
    return reduce(DataFrame.unionByName, parts).where(F.col(key).isNotNull()).distinct()


def _delete_free(db: RetailTables, table: str, keys: DataFrame, policies: dict[str, str]) -> tuple[RetailTables, list[DataFrame]]:
    key = KEYS[table]
    removed = [_removed(db.table(table).join(keys, key, "left_semi").select(key).distinct(), table, key)]
    new_db = db.with_tables(**{table: db.table(table).join(keys, key, "left_anti").select(*db.table(table).columns)})
    for rel in _children_of(table):
        if policies.get(rel.name, "restrict") != "cascade":
            continue
        child_key = KEYS[rel.child]
        doomed = db.table(rel.child).join(keys.withColumnRenamed(key, rel.column), rel.column, "left_semi")
        new_db, more = _delete_free(new_db, rel.child, doomed.select(child_key).distinct(), policies)
        removed += more
    return new_db, removed


def delete_rows(
    db: RetailTables, table: str, keys: DataFrame, policies: dict[str, str] | None = None
) -> Cascade:
    """Delete rows of ``table`` by key under the delete policy of every foreign key.

    Restricted keys are found first, all the way down the cascades, and are
    reported with outcome ``blocked``; the other keys are deleted together with
    everything that cascades from them (outcome ``deleted``).
    """
    policies = {**DEFAULT_POLICIES, **(policies or {})}
    key = KEYS[table]
    keys = keys.toDF(key).where(F.col(key).isNotNull()).distinct()
    blocked = blocked_keys(db, table, keys, policies)
    free = keys.join(blocked, key, "left_anti")
    new_db, removed = _delete_free(db, table, free, policies)
    report = reduce(DataFrame.unionByName, removed).withColumn("outcome", F.lit("deleted")).unionByName(
        _removed(blocked, table, key, "blocked")
    )
    return Cascade(new_db, report)
