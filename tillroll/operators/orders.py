"""The order browser: scope, search, the newest-k limit, and the counters around it.

The limit is taken before the label joins, as the browser does, so fewer than
``k`` rows may be shown although more orders exist. "Newest" sorts NULL dates
first and breaks ties by the higher order number. The limit is an ordered
``limit`` (``TakeOrderedAndProject``): each partition keeps its own top ``k``
and one task merges them, so no full sort of the orders happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relations import with_labels
from tillroll.operators.search import search_orders
from tillroll.sources.tables import RetailTables



def newest_first() -> tuple[F.Column, F.Column]:
    """Order date descending with NULL dates first, then the higher order number."""
    return F.desc_nulls_first("order_date"), F.desc("order_id")


def orders_scope(db: RetailTables, store_id: int | None = None, customer_id: int | None = None) -> DataFrame:
    """Orders of one store, one customer, both or neither (a NULL column never matches)."""
    orders = db.shop_orders
    if store_id is not None:
        orders = orders.where(F.col("store_id") == F.lit(store_id))
    if customer_id is not None:
        orders = orders.where(F.col("customer_id") == F.lit(customer_id))
    return orders


def latest_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest orders, newest first."""
    return orders.orderBy(*newest_first()).limit(k)


def orders_view(
    db: RetailTables,
    store_id: int | None = None,
    customer_id: int | None = None,
    text: str = "",
    show_all: bool = False,
    k: int = 10,
) -> DataFrame:
    """The order browser: scope, then search, then the newest ``k``, then the label joins."""
    orders = search_orders(orders_scope(db, store_id, customer_id), db, text)
    if not show_all:
        orders = latest_orders(orders, k)
    rows = with_labels(orders, db, ("customers", "stores"), "inner")
    return rows.select("order_id", "order_date", "surname", "store_name").orderBy(*newest_first())


def orders_count(db: RetailTables, **view) -> DataFrame:
    """How many rows the order browser shows with the given settings (one row)."""
    return orders_view(db, **view).agg(F.count(F.lit(1)).cast("bigint").alias("orders_count"))


def next_order_id(db: RetailTables) -> DataFrame:
    """The number the next new order receives: the largest order number plus one, or 1 (one row)."""
    return db.shop_orders.agg(
        (F.coalesce(F.max("order_id"), F.lit(0)) + 1).cast("bigint").alias("next_order_id")
    )
