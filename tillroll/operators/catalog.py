"""Catalogue and order reports with left-joined labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relations import PRODUCT_LABEL_TABLES, with_labels
from tillroll.operators.sales import qualifying_orders
from tillroll.schema import AMOUNT
from tillroll.sources.tables import RetailTables


def category_value(db: RetailTables) -> DataFrame:
    """Per category: number of products, total and average list price; empty categories show zeros.

    Products are aggregated by category id first (map-side partial
    aggregation leaves one row per category and partition), then joined to
    the small category table, so the product table is never joined row by row.
    """
    per_category = db.products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products_count"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("priced"),
    )
    rows = db.categories.join(per_category, "category_id", "left").select(
        "category_id",
        "category_name",
        F.coalesce(F.col("products_count"), F.lit(0)).cast("bigint").alias("products_count"),
        F.coalesce(F.col("price_sum"), F.lit(0)).cast(AMOUNT).alias("total_price"),
        F.coalesce(
            F.try_divide(F.col("price_sum").cast("double"), F.col("priced")), F.lit(0.0)
        ).alias("average_price"),
    )
    return rows.orderBy(F.desc("total_price"), F.asc_nulls_last("category_name"), "category_id")


def products_by_price(db: RetailTables) -> DataFrame:
    """Every product with its labels (NULL when unresolved), cheapest first."""
    rows = with_labels(db.products, db, PRODUCT_LABEL_TABLES, "left")
    return rows.select(
        "product_id", "product_name", "price", "category_name", "shipper_name", "storage_address"
    ).orderBy(F.asc_nulls_last("price"), F.asc_nulls_last("product_name"), "product_id")


def products_ordered_last_year(db: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Products with at least one line on an order dated in the trailing year, once each.

    The qualifying product ids are reduced with a partially aggregated
    ``distinct`` before they meet the product table through a semi-join, in
    place of joining every line and de-duplicating afterwards.
    """
    orders = qualifying_orders(db.shop_orders, as_of, trailing_year=True).select("order_id")
    sold = db.order_items.join(orders, "order_id", "left_semi").select("product_id").distinct()
    rows = with_labels(
        db.products.join(sold, "product_id", "left_semi"), db, PRODUCT_LABEL_TABLES, "left"
    )
    return rows.select(
        "product_id", "product_name", "category_name", "shipper_name", "storage_address"
    ).orderBy(F.asc_nulls_last("product_name"), "product_id")


def orders_report(db: RetailTables) -> DataFrame:
    """Every order with its date, customer surname and store name (NULL when unresolved)."""
    rows = with_labels(db.shop_orders, db, ("customers", "stores"), "left")
    return rows.select("order_id", "order_date", "surname", "store_name").orderBy("order_id")
