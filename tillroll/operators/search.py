"""Search boxes: substring search with LIKE wildcards, ignoring case.

The text is stripped, ``%`` and ``_`` stay wildcards and a backslash makes the
next character literal (see ``tillroll.functions.text.search_pattern``). The
match is ``ILIKE``, which Spark evaluates on the JVM inside generated code and
simplifies to a plain ``contains`` when the pattern has no inner wildcard.
An empty text keeps every row, except for products and phones, where NULL
values are still dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import contains_text
from tillroll.operators.joins import left_join_on_key
from tillroll.operators.relations import PRODUCT_LABEL_TABLES, products_resolved, with_labels
from tillroll.sources.tables import RetailTables


def search_products(db: RetailTables, text: str) -> DataFrame:
    """Resolved products whose name contains ``text``; NULL names never match."""
    return products_resolved(db).where(contains_text(F.col("product_name"), text)).orderBy("product_id")


def search_categories(db: RetailTables, text: str) -> DataFrame:
    return db.categories.where(
        contains_text(F.col("category_name"), text, empty_matches_null=True)
    ).orderBy("category_id")


def search_customers_by_phone(db: RetailTables, text: str) -> DataFrame:
    """Customers whose phone contains ``text``, as stored; NULL phones never match."""
    return db.customers.where(contains_text(F.col("customers_phone"), text)).orderBy("customer_id")


def search_shippers(db: RetailTables, text: str) -> DataFrame:
    return db.shippers.where(
        contains_text(F.col("shipper_name"), text, empty_matches_null=True)
    ).orderBy("shipper_id")


def search_storages(db: RetailTables, text: str) -> DataFrame:
    return db.storages.where(
        contains_text(F.col("storage_address"), text, empty_matches_null=True)
    ).orderBy("storage_id")


def search_stores(db: RetailTables, text: str) -> DataFrame:
    return db.stores.where(
        contains_text(F.col("store_name"), text, empty_matches_null=True)
    ).orderBy("store_id")


def products_by_shipper_name(db: RetailTables, name: str) -> DataFrame:
    """Resolved products whose shipper's name equals ``name`` exactly (no trimming, no wildcards)."""
    return products_resolved(db).where(F.col("shipper_name") == F.lit(name)).orderBy("product_id")


def product_picker(db: RetailTables, text: str = "") -> DataFrame:
    """Every product with price and category name (NULL when unresolved), by name."""
    rows = with_labels(db.products, db, PRODUCT_LABEL_TABLES[:1], "left")
    rows = rows.where(contains_text(F.col("product_name"), text, empty_matches_null=True))
    return rows.select("product_id", "product_name", "price", "category_name").orderBy(
        F.asc_nulls_last("product_name"), "product_id"
    )


def matching_customers(db: RetailTables, text: str) -> DataFrame:
    """Keys of customers whose surname contains ``text``."""
    return db.customers.where(contains_text(F.col("surname"), text)).select("customer_id")


def _orders_by_surname(orders: DataFrame, db: RetailTables, text: str) -> DataFrame:
    if not (text or "").strip():
        return orders
    return orders.join(matching_customers(db, text), "customer_id", "left_semi").select(*orders.columns)


def as_order_number(text: str | None) -> int | None:
    """The order number an all-digit search text stands for (ASCII digits fitting a BIGINT)."""
    stripped = (text or "").strip()
    if stripped and stripped.isascii() and stripped.isdigit():
        number = int(stripped)
        if number <= 2**63 - 1:
            return number
    return None


def search_orders(orders: DataFrame, db: RetailTables, text: str) -> DataFrame:
    """The order search box: by number when the text is all digits, always by surname.

    For an all-digit text an order is kept when its number equals the text or
    its customer's surname contains the digits, each order once. Otherwise the
    text is matched against surnames only; an empty text keeps every order.
    """
    number = as_order_number(text)
    if number is None:
        return _orders_by_surname(orders, db, text)
    hits = matching_customers(db, text).withColumn("surname_hit", F.lit(True))
    joined = left_join_on_key(orders, hits, "customer_id")
    return joined.where((F.col("order_id") == F.lit(number)) | F.col("surname_hit").isNotNull()).select(
        *orders.columns
    )


def search_orders_by_surname(db: RetailTables, text: str) -> DataFrame:
    """Orders whose customer's surname contains ``text``; an empty text keeps every order."""
    return _orders_by_surname(db.shop_orders, db, text).orderBy("order_id")


def search_orders_by_number(db: RetailTables, text: str) -> DataFrame:
    """Orders with the number ``text`` or whose customer's surname contains it."""
    return search_orders(db.shop_orders, db, text).orderBy("order_id")
