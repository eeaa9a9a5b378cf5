"""Key-to-label joins, master-detail views and key lookups.

Browsers resolve foreign keys with inner joins, so a product or order whose
key is NULL or dangling is hidden; reports use left joins and keep every row
with NULL labels. The dimension tables (categories, shippers, storages,
stores) are small, so the planner broadcasts them from their file sizes; joins
against the growing tables (customers, products, orders) are left to adaptive
execution, which broadcasts a side only when its runtime size is below the
threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import hot_keys, join_splitting_hot_keys, left_join_on_key
from tillroll.schema import KEYS, LABELS
from tillroll.sources.tables import RetailTables

PRODUCT_LABEL_TABLES = ("categories", "shippers", "storages")
PRODUCT_FK = {"categories": "category_id", "shippers": "shipper_id", "storages": "storage_id"}


def label_of(db: RetailTables, table: str) -> DataFrame:
    """(key, label) pairs of a referenced table."""
    return db.table(table).select(KEYS[table], LABELS[table])


def with_labels(df: DataFrame, db: RetailTables, tables: tuple[str, ...], how: str) -> DataFrame:
    """Add the label of each referenced table, joining on its foreign key column.

    Left joins keep rows whose key is NULL out of the shuffle (see
    ``tillroll.operators.joins``).
    """
    for table in tables:
        if how == "left":
            df = left_join_on_key(df, label_of(db, table), KEYS[table])
        else:
            df = df.join(label_of(db, table), KEYS[table], how)
    return df


def products_resolved(db: RetailTables) -> DataFrame:
    """The product browser: products whose category, shipper and storage all resolve, by key."""
    rows = with_labels(db.products, db, PRODUCT_LABEL_TABLES, "inner")
    return rows.select(
        "product_id", "product_name", "price", "category_name", "shipper_name", "storage_address"
    ).orderBy("product_id")


def orders_resolved(db: RetailTables) -> DataFrame:
    """The order list: orders whose customer and store resolve, newest first."""
    rows = with_labels(db.shop_orders, db, ("customers", "stores"), "inner")
    return rows.select("order_id", "order_date", "surname", "store_name").orderBy(
        F.desc_nulls_first("order_date"), F.desc("order_id")
    )


def parent_keys(db: RetailTables, table: str, keys: DataFrame | None) -> DataFrame:
    """The keys of ``table`` to drill into: given ones that exist, or all of them."""
    all_keys = db.table(table).select(KEYS[table])
    if keys is None:
        return all_keys
    return all_keys.join(keys.select(KEYS[table]).distinct(), KEYS[table], "left_semi")


def order_lines(db: RetailTables, order_ids: DataFrame | None = None) -> DataFrame:
    """Lines of saved orders with the product name in place of the product key.

    Copies of a line give one row; lines of missing orders and lines whose
    product does not resolve are hidden.
    """
    lines = db.order_items.join(parent_keys(db, "shop_orders", order_ids), "order_id", "left_semi")
    lines = lines.dropDuplicates(["order_id", "item_id"])
    hot = hot_keys(db.order_items.select("product_id"), "product_id").cache()
    rows = join_splitting_hot_keys(lines, db.products.select("product_id", "product_name"), "product_id", hot)
    return rows.select("item_id", "quantity", "product_name", "order_id").orderBy("order_id", "item_id")


def category_products(db: RetailTables, category_ids: DataFrame | None = None) -> DataFrame:
    """Products of the given (default: all) categories, with shipper name and storage address."""
    rows = db.products.join(parent_keys(db, "categories", category_ids), "category_id", "left_semi")
    rows = with_labels(rows, db, ("shippers", "storages"), "inner")
    return rows.select(
        "product_id", "product_name", "price", "category_id", "shipper_name", "storage_address"
    ).orderBy("category_id", "product_id")


def shipper_products(db: RetailTables, shipper_ids: DataFrame | None = None) -> DataFrame:
    """Products of the given (default: all) shippers, with category name and storage address."""
    rows = db.products.join(parent_keys(db, "shippers", shipper_ids), "shipper_id", "left_semi")
    rows = with_labels(rows, db, ("categories", "storages"), "inner")
    return rows.select(
        "product_id", "product_name", "price", "category_name", "shipper_id", "storage_address"
    ).orderBy("shipper_id", "product_id")


def storage_products(db: RetailTables, storage_ids: DataFrame | None = None) -> DataFrame:
    """Products held in the given (default: all) storages, with category and shipper names."""
    rows = db.products.join(parent_keys(db, "storages", storage_ids), "storage_id", "left_semi")
    rows = with_labels(rows, db, ("categories", "shippers"), "inner")
    return rows.select(
        "product_id", "product_name", "price", "category_name", "shipper_name", "storage_id"
    ).orderBy("storage_id", "product_id")


def store_orders(db: RetailTables, store_ids: DataFrame | None = None) -> DataFrame:
    """Orders of the given (default: all) stores, with the customer's surname."""
    rows = db.shop_orders.join(parent_keys(db, "stores", store_ids), "store_id", "left_semi")
    rows = with_labels(rows, db, ("customers",), "inner")
    return rows.select("order_id", "order_date", "surname", "store_id").orderBy("store_id", "order_id")


def order_customer_phone(db: RetailTables) -> DataFrame:
    """Every order with its customer's phone, or the empty string when there is none."""
    rows = left_join_on_key(
        db.shop_orders.select("order_id", "customer_id"),
        db.customers.select("customer_id", "customers_phone"),
        "customer_id",
    )
    return rows.select(
        "order_id", "customer_id", F.coalesce(F.col("customers_phone"), F.lit("")).alias("customers_phone")
    ).orderBy("order_id")


def product_key_choices(db: RetailTables) -> DataFrame:
    """The (key, label) pairs each foreign key of a product may take."""
    parts = [
        label_of(db, table).select(
            F.lit(PRODUCT_FK[table]).alias("fk_column"),
            F.col(KEYS[table]).alias("fk_key"),
            F.col(LABELS[table]).alias("label"),
        )
        for table in PRODUCT_LABEL_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("fk_column", "fk_key")


def lookup_by_key(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``; unsaved keys (NULL, 0, negative) find nothing."""
    wanted = keys.select(F.col(key)).where(F.col(key) > 0)
    return df.join(wanted, key, "left_semi").orderBy(key)


def browse_table(db: RetailTables, table: str) -> DataFrame:
    """A table as its editor lists it: every row as stored, in ascending key order."""
    return db.table(table).orderBy(KEYS[table])


def project_labeled(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Pick, order and relabel columns for display: ``[(column, label), ...]``; others (keys) are hidden."""
    return df.select(*[F.col(name).alias(label) for name, label in columns])
