"""Saving an order editor session: order headers first, then their lines, as one unit.

New orders are numbered after the largest order id; lines sent with the
temporary (negative) id of a new order are attached to it. A deleted order
takes all its lines with it before the line changes are judged, so edits of
those lines are refused as absent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_of_column
from tillroll.operators.changes import Applied, apply_in_order
from tillroll.operators.joins import left_join_on_key
from tillroll.operators.keys import largest_key
from tillroll.operators.validation import unique_changes
from tillroll.sources.tables import RetailTables

ORDER_COLUMNS = ["order_date", "customer_id", "store_id"]
LINE_COLUMNS = ["quantity", "product_id", "order_id"]


@dataclass(frozen=True)
class SavedOrders:
    db: RetailTables
    orders: Applied
    lines: Applied

    @property
    def rejected(self) -> DataFrame:
        """Refused changes of both tables: ``table_name, seq, op, row_key, reason``."""
        orders = self.orders.rejected.select(
            F.lit("shop_orders").alias("table_name"), "seq", "op", F.col("order_id").alias("row_key"), "reason"
        )
        lines = self.lines.rejected.select(
            F.lit("order_items").alias("table_name"), "seq", "op", F.col("item_id").alias("row_key"), "reason"
        )
        return orders.unionByName(lines)


def temporary_ids(order_outcomes: DataFrame, order_changes: DataFrame) -> DataFrame:
    """``(temp_id, new_order_id)`` of the orders just inserted; a temporary id sent twice means the later insert.

    The new numbers are read from the outcome of the order changes, so they
    are exactly the keys the orders were saved under.
    """
    inserted = order_outcomes.where(F.col("outcome") == "inserted").select(
        "seq", F.col("order_id").alias("new_order_id")
    )
    sent = unique_changes(order_changes.where(F.col("op") == "insert")).select(
        "seq", F.col("order_id").alias("temp_id")
    )
    return (
        inserted.join(sent, "seq")
        .where(F.col("temp_id").isNotNull())
        .groupBy("temp_id")
        .agg(F.max_by("new_order_id", "seq").alias("new_order_id"))
    )


def save_orders_with_lines(
    db: RetailTables,
    order_changes: DataFrame,
    order_item_changes: DataFrame,
    today: dt.date | None = None,
) -> SavedOrders:
    order_set = unique_changes(order_changes).select(
        "seq",
        "op",
        "order_id",
        F.lit(None).cast("string").alias("reason"),
        F.when(F.col("op") == "insert", F.coalesce(F.col("order_date"), as_of_column(today)))
        .otherwise(F.col("order_date"))
        .alias("order_date"),
        "customer_id",
        "store_id",
    )
    orders = apply_in_order(db.shop_orders, "order_id", order_set, ORDER_COLUMNS)
    deleted_orders = orders.outcomes.where(F.col("outcome") == "deleted").select("order_id")
    lines_now = (
        db.order_items.dropDuplicates(["item_id"])
        .join(deleted_orders, "order_id", "left_anti")
        .select(*db.order_items.columns)
    )

    ins = F.col("op") == "insert"
    mapped = (
        unique_changes(order_item_changes)
        .join(temporary_ids(orders.outcomes, order_changes), F.col("order_id") == F.col("temp_id"), "left")
        .withColumn(
            "order_id",
            F.when(ins & (F.col("order_id") < 0), F.col("new_order_id")).otherwise(F.col("order_id")),
        )
    )
    saved_orders = orders.table.select("order_id").withColumn("_order", F.lit(True))
    known_products = db.products.select("product_id").withColumn("_product", F.lit(True))
    line_set = (
        left_join_on_key(left_join_on_key(mapped, saved_orders, "order_id"), known_products, "product_id")
        .select(
            "seq",
            "op",
            "item_id",
            F.when(ins | (F.col("op") == "update"),
                   F.when(F.col("_order").isNull(), F.lit("no order"))
                   .when(F.col("_product").isNull(), F.lit("no product"))).alias("reason"),
            F.when(ins, F.coalesce(F.col("quantity"), F.lit(1))).otherwise(F.col("quantity")).alias("quantity"),
            "product_id",
            "order_id",
        )
    )
    # New line keys follow the largest item id of the lines as given, even if
    # that line went with a deleted order: a key is never handed out twice.
    lines = apply_in_order(
        lines_now, "item_id", line_set, LINE_COLUMNS, key_floor=largest_key(db.order_items, "item_id")
    )
    new_db = db.with_tables(shop_orders=orders.table, order_items=lines.table)
    return SavedOrders(new_db, orders, lines)
