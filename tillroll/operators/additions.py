"""Adding rows under a parent: new orders, order lines, and products under a shipper or storage.

Defaults follow the editors: today's date, one piece, price 0, and the
"first" category, shipper, storage or customer, taken as the smallest key
(NULL when that table is empty). Smallest and largest keys are scalar
subqueries, computed once by the planner and inlined as literals, not joined
against every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_of_column
from tillroll.operators.changes import PRODUCT_SET_COLUMNS, parsed_product_changes
from tillroll.operators.joins import left_join_on_key
from tillroll.operators.keys import allocate_keys, smallest_key
from tillroll.operators.validation import unique_changes
from tillroll.schema import PRICE


def _inserts(changes: DataFrame) -> DataFrame:
    return unique_changes(changes.where(F.col("op") == "insert"))


def create_orders(shop_orders: DataFrame, order_changes: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Every insert becomes an order numbered after the largest one, dated today unless given.

    ``temp_id`` keeps the (negative or NULL) id the client used, so that lines
    sent with that temporary id can be attached to the new order.
    """
    new = allocate_keys(
        _inserts(order_changes).withColumnRenamed("order_id", "temp_id"), shop_orders, "order_id"
    )
    return new.select(
        "seq",
        "temp_id",
        "order_id",
        F.coalesce(F.col("order_date"), as_of_column(today)).alias("order_date"),
        "customer_id",
        "store_id",
    ).orderBy("seq")


def add_store_orders(
    shop_orders: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    order_changes: DataFrame,
    today: dt.date | None = None,
) -> DataFrame:
    """New orders under saved stores; date defaults to today and customer to the first one."""
    candidates = _inserts(order_changes).join(stores.select("store_id"), "store_id", "left_semi")
    new = allocate_keys(candidates.drop("order_id"), shop_orders, "order_id")
    return new.select(
        "seq",
        "order_id",
        F.coalesce(F.col("order_date"), as_of_column(today)).alias("order_date"),
        F.coalesce(F.col("customer_id"), smallest_key(customers, "customer_id")).alias("customer_id"),
        "store_id",
    ).orderBy("seq")


def add_order_items(
    order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, order_item_changes: DataFrame
) -> DataFrame:
    """New lines for saved orders, one piece by default; refused rows keep a reason and no key."""
    orders = shop_orders.select("order_id").withColumn("_order", F.lit(True))
    known = products.select("product_id").withColumn("_product", F.lit(True))
    candidates = (
        left_join_on_key(left_join_on_key(_inserts(order_item_changes), orders, "order_id"), known, "product_id")
        .withColumn(
            "reason",
            F.when(F.col("order_id").isNull() | (F.col("order_id") <= 0), F.lit("unsaved order"))
            .when(F.col("_order").isNull(), F.lit("no order"))
            .when(F.col("_product").isNull(), F.lit("no product")),
        )
    )
    accepted = allocate_keys(
        candidates.where(F.col("reason").isNull()).drop("item_id"), order_items, "item_id"
    ).select(
        "seq",
        "item_id",
        F.coalesce(F.col("quantity"), F.lit(1)).cast("int").alias("quantity"),
        "product_id",
        "order_id",
        "reason",
    )
    refused = candidates.where(F.col("reason").isNotNull()).select(
        "seq",
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("int").alias("quantity"),
        "product_id",
        "order_id",
        "reason",
    )
    return accepted.unionByName(refused).orderBy("seq")


def _add_products_under(
    parent: str,
    products: DataFrame,
    parents: DataFrame,
    defaults: dict[str, DataFrame],
    product_changes: DataFrame,
) -> DataFrame:
    parsed = parsed_product_changes(product_changes.where(F.col("op") == "insert"))
    candidates = parsed.where(F.col("reason").isNull() & F.col(parent).isNotNull()).join(
        parents.select(parent), parent, "left_semi"
    )
    new = allocate_keys(candidates.drop("product_id"), products, "product_id")
    out = []
    for col in PRODUCT_SET_COLUMNS:
        if col == "price":
            out.append(F.coalesce(F.col("price"), F.lit(0).cast(PRICE)).alias("price"))
        elif col in defaults:
            out.append(F.coalesce(F.col(col), smallest_key(defaults[col], col)).alias(col))
        else:
            out.append(F.col(col))
    return new.select("seq", "product_id", *out).orderBy("seq")


def add_shipper_products(
    products: DataFrame,
    categories: DataFrame,
    shippers: DataFrame,
    storages: DataFrame,
    product_changes: DataFrame,
) -> DataFrame:
    """New products under saved shippers: price 0, first category and first storage by default."""
    return _add_products_under(
        "shipper_id",
        products,
        shippers,
        {"category_id": categories, "storage_id": storages},
        product_changes,
    )


def add_storage_products(
    products: DataFrame,
    categories: DataFrame,
    shippers: DataFrame,
    storages: DataFrame,
    product_changes: DataFrame,
) -> DataFrame:
    """New products in saved storages: price 0, first category and first shipper by default."""
    return _add_products_under(
        "storage_id",
        products,
        storages,
        {"category_id": categories, "shipper_id": shippers},
        product_changes,
    )
