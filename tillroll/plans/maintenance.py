"""Scheduled maintenance jobs: checking and applying the change sets clients send.

Each job reads the change sets under ``root`` and writes to the snapshot store
in the folder ``out`` (by default a fresh one below the cluster's checkpoint
root), never over its input. Tables start as those under ``root``; once a job
has changed one, later jobs with the same ``out`` go on from its new state.
What a job refuses is stored beside the tables as ``rejected``, with the reason
where there is more than one:

    store = SnapshotStore(spark, out, source=root)
    store.read("products"), store.read("rejected")

``rejected`` is that of the latest job. The returned DataFrame is read back
from what was written, so the work is done once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import additions, cascade, changes, order_save, validation
from tillroll.plans.jobs import TODAY
from tillroll.session import scratch_path
from tillroll.sources.sinks import SnapshotStore
from tillroll.sources.tables import read_changes


def open_store(spark: SparkSession, root: str, out: str | None, purpose: str) -> SnapshotStore:
    return SnapshotStore(spark, out or scratch_path(spark, purpose), source=root)


def _split_job(store: SnapshotStore, halves: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Store valid and rejected entries apart; return both, each with its flag."""
    valid, rejected = halves
    return store.write("valid", valid).unionByName(store.write("rejected", rejected)).orderBy("seq")


def validate_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "validate_products")
    return _split_job(store, validation.validate_products(read_changes(spark, root, "product_changes")))


def validate_required_name_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "validate_required_name")
    return _split_job(store, validation.validate_required_name(read_changes(spark, root, "directory_changes")))


def validate_new_master_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "validate_new_master")
    return _split_job(store, validation.validate_new_master(read_changes(spark, root, "directory_changes")))


def insert_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "insert_products")
    accepted, refused = changes.insert_products(store.read("products"), read_changes(spark, root, "product_changes"))
    store.write("rejected", refused)
    return _append(store, "products", accepted)


def _append(store: SnapshotStore, table: str, new: DataFrame) -> DataFrame:
    """Store the new rows with what is known about them as ``created``, and add them to their table."""
    columns = store.read(table).columns
    created = store.write("created", new)
    store.append(table, created.select(*columns))
    return created.orderBy("seq")


def update_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "update_products")
    applied = changes.update_products(store.read("products"), read_changes(spark, root, "product_changes"))
    store.write("rejected", applied.rejected)
    return store.write("products", applied.table)


def delete_products_restrict_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "delete_products_restrict")
    products = store.read("products")
    outcomes, _ = changes.delete_products_restrict(
        products, store.read("order_items"), read_changes(spark, root, "product_changes")
    )
    written = store.write("outcomes", outcomes)
    deleted = written.where(F.col("outcome") == "deleted").select("product_id")
    store.write("products", products.join(deleted, "product_id", "left_anti").select(*products.columns))
    return written.orderBy("product_id")


def create_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "create_orders")
    new = additions.create_orders(store.read("shop_orders"), read_changes(spark, root, "order_changes"), TODAY)
    return _append(store, "shop_orders", new)


def add_store_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "add_store_orders")
    db = store.read_tables()
    new = additions.add_store_orders(
        db.shop_orders, db.stores, db.customers, read_changes(spark, root, "order_changes"), TODAY
    )
    return _append(store, "shop_orders", new)


def add_order_items_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "add_order_items")
    db = store.read_tables()
    new = additions.add_order_items(
        db.order_items, db.shop_orders, db.products, read_changes(spark, root, "order_item_changes")
    )
    judged = store.write("candidates", new)
    store.write("rejected", judged.where(F.col("reason").isNotNull()))
    store.append("order_items", judged.where(F.col("reason").isNull()).select(*db.order_items.columns))
    return judged.orderBy("seq")


def _add_products_job(spark: SparkSession, root: str, out: str | None, add: Callable, purpose: str) -> DataFrame:
    store = open_store(spark, root, out, purpose)
    db = store.read_tables()
    new = add(db.products, db.categories, db.shippers, db.storages, read_changes(spark, root, "product_changes"))
    return _append(store, "products", new)


def add_shipper_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _add_products_job(spark, root, out, additions.add_shipper_products, "add_shipper_products")


def add_storage_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _add_products_job(spark, root, out, additions.add_storage_products, "add_storage_products")


def apply_product_changes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "apply_product_changes")
    applied = changes.apply_product_changes(
        store.read("products"), store.read("order_items"), read_changes(spark, root, "product_changes")
    )
    return store.write_together({"products": applied.table, "rejected": applied.rejected})["products"]


def apply_category_changes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "apply_category_changes")
    applied = changes.apply_category_changes(
        store.read("categories"), store.read("products"), read_changes(spark, root, "directory_changes")
    )
    return store.write_together({"categories": applied.table, "rejected": applied.rejected})["categories"]


def apply_customer_changes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "apply_customer_changes")
    applied = changes.apply_customer_changes(
        store.read("customers"), store.read("shop_orders"), read_changes(spark, root, "directory_changes")
    )
    return store.write_together({"customers": applied.table, "rejected": applied.rejected})["customers"]


def _cascade_job(store: SnapshotStore, result: cascade.Cascade, changed: list[str]) -> DataFrame:
    """Publish the tables that lost rows together, with the list of removed rows."""
    tables = {"removed": result.removed} | {name: result.db.table(name) for name in changed}
    return store.write_together(tables)["removed"].orderBy("table_name", "row_key")


def delete_orders_cascade_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "delete_orders_cascade")
    keys = cascade.delete_keys(read_changes(spark, root, "order_changes"), "order_id")
    return _cascade_job(store, cascade.delete_orders_cascade(store.read_tables(), keys), ["shop_orders", "order_items"])


def delete_stores_cascade_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "delete_stores_cascade")
    # Stored first: their true size lets the planner find the orders of a few stores without shuffling all orders by store.
    keys = store.write("requested", cascade.delete_keys(read_changes(spark, root, "directory_changes"), "row_key", "stores"))
    result = cascade.delete_stores_cascade(store.read_tables(), keys)
    return _cascade_job(store, result, ["stores", "shop_orders", "order_items"])


def delete_storages_cascade_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "delete_storages_cascade")
    keys = cascade.delete_keys(read_changes(spark, root, "directory_changes"), "row_key", "storages")
    return _cascade_job(store, cascade.delete_storages_cascade(store.read_tables(), keys), ["storages", "products"])


def save_orders_with_lines_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = open_store(spark, root, out, "save_orders_with_lines")
    saved = order_save.save_orders_with_lines(
        store.read_tables(),
        read_changes(spark, root, "order_changes"),
        read_changes(spark, root, "order_item_changes"),
        TODAY,
    )
    tables = {"shop_orders": saved.db.shop_orders, "order_items": saved.db.order_items, "rejected": saved.rejected}
    return store.write_together(tables)["order_items"]
