"""Closing a business day: all pending changes in the order that lets them see each other."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.changes import apply_product_changes
from tillroll.operators.directory import apply_directory_changes
from tillroll.operators.order_save import save_orders_with_lines
from tillroll.sources.tables import RetailTables


@dataclass(frozen=True)
class ClosedDay:
    """The new tables, and the refused changes: ``table_name, seq, op, row_key, reason``."""

    db: RetailTables
    rejected: DataFrame


def close_business_day(
    db: RetailTables,
    directory_changes: DataFrame,
    product_changes: DataFrame,
    order_changes: DataFrame,
    order_item_changes: DataFrame,
    today: dt.date | None = None,
) -> ClosedDay:
    """Apply a day's directory edits, then its product edits, then its orders with their lines.

    Each step is judged against the tables that the one before it left. New
    orders without a date get ``today``.
    """
    directories = apply_directory_changes(db, directory_changes)
    products = apply_product_changes(directories.db.products, directories.db.order_items, product_changes)
    saved = save_orders_with_lines(directories.db.with_tables(products=products.table), order_changes, order_item_changes, today)
    refused = directories.outcomes.where("outcome = 'rejected'").select(F.col("target").alias("table_name"), "seq", "op", "row_key", "reason")
    refused_products = products.rejected.select(F.lit("products").alias("table_name"), "seq", "op", F.col("product_id").alias("row_key"), "reason")
    return ClosedDay(saved.db, refused.unionByName(refused_products).unionByName(saved.rejected))
