"""Sales measures: pieces sold, orders with sales and amount at current list prices.

Shape of every plan here, chosen for a fact table with one very hot product:

1. Order lines are hash-partitioned by ``order_id`` (a key without skew) and
   semi-joined to the qualifying orders. When the orders are too large to
   broadcast, the sort-merge join reuses that partitioning, so the lines are
   shuffled exactly once.
2. Re-delivered copies are dropped on ``(order_id, item_id)``. Copies are equal
   rows, so this is the same as one row per ``item_id``, and the hash
   partitioning on ``order_id`` already clusters it: no extra shuffle.
3. Lines are summed per ``(product_id, order_id)``, again inside the same
   partitioning, and only then per product, with map-side partial aggregation;
   the hot product never meets a single task with all its rows.
4. The amount is ``price * sum(quantity)`` per product, joined after the
   aggregation, so the per-line join with products is avoided wherever the
   grouping is by product. Where it is not (category, store, customer, order),
   the join runs on partially aggregated pairs and splits off the hot
   products: their lines meet a broadcast of just those products' rows
   (bounded by their number), the rest take the shuffled join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.dates import as_of_column, in_trailing_year
from tillroll.operators.joins import hot_keys, join_splitting_hot_keys
from tillroll.schema import AMOUNT, NO_CATEGORY
from tillroll.sources.tables import RetailTables


def hot_products(db: RetailTables) -> DataFrame:
    """Products on more than a thousandth of all order lines (at most a thousand of them).

    The list is cached: it has at most a thousand rows, and Spark matches
    cached plans by their content, so every report of a session over the same
    lines reuses it instead of counting the lines again.
    """
    return hot_keys(db.order_items.select("product_id"), "product_id").cache()


def qualifying_orders(orders: DataFrame, as_of: dt.date | str | None = None, trailing_year: bool = False) -> DataFrame:
    """Orders whose lines count as sales: all of them, or those dated in the trailing year."""
    if trailing_year:
        orders = orders.where(in_trailing_year(F.col("order_date"), as_of))
    return orders


def sale_lines(db: RetailTables, as_of: dt.date | str | None = None, trailing_year: bool = False) -> DataFrame:
    """Order lines of existing (and, if asked, recent) orders, one row per line."""
    orders = qualifying_orders(db.shop_orders, as_of, trailing_year).select("order_id")
    lines = db.order_items.repartition("order_id").join(orders, "order_id", "left_semi")
    return lines.dropDuplicates(["order_id", "item_id"])


def unique_lines(order_items: DataFrame) -> DataFrame:
    """Every order line once, whatever its order; the lines of an order share a partition.

    Lines without an order would all meet in one task, so ``spread`` deals them out by their own id.
    """
    lines = order_items.withColumn("spread", F.when(F.col("order_id").isNull(), F.col("item_id")))
    return lines.repartition("order_id", "spread").dropDuplicates(["order_id", "spread", "item_id"])


def product_measures(lines: DataFrame) -> DataFrame:
    """Per product id on the lines: ``total_quantity`` and ``orders_count`` (distinct non-NULL orders)."""
    together = [c for c in ("order_id", "spread") if c in lines.columns]
    pairs = lines.groupBy("product_id", *together).agg(F.sum("quantity").alias("quantity"))
    return pairs.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("order_id").alias("orders_count"),
    )


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)


def _amount(price: str = "price", quantity: str = "total_quantity") -> F.Column:
    return F.coalesce(F.col(price) * F.col(quantity), F.lit(0)).cast(AMOUNT)


def category_labels(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("category_id").alias("cat_key"), F.col("category_name").alias("cat_name")
    )


def _products_with_category(db: RetailTables) -> DataFrame:
    """Products with ``cat_key``: their category id if it names a category, else NULL."""
    return db.products.join(
        category_labels(db.categories), F.col("category_id") == F.col("cat_key"), "left"
    )


def sales_by_product_report(
    db: RetailTables, as_of: dt.date | str | None = None, trailing_year: bool = False
) -> DataFrame:
    """Every product with its category name and its sales measures; unsold products show zeros."""
    measures = product_measures(sale_lines(db, as_of, trailing_year))
    rows = (
        _products_with_category(db)
        .join(measures, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce(F.col("cat_name"), F.lit(NO_CATEGORY)).alias("category_name"),
            _zero("total_quantity"),
            _zero("orders_count"),
            _amount().alias("total_amount"),
        )
    )
    return rows.orderBy(F.desc("total_quantity"), F.asc_nulls_last("product_name"), "product_id")


def sales_by_product(db: RetailTables) -> DataFrame:
    """Sales per product over all existing orders, whatever their date."""
    return sales_by_product_report(db)


def sales_by_product_last_year(db: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales per product over the trailing year ending on ``as_of`` (today if not given)."""
    return sales_by_product_report(db, as_of, trailing_year=True)


def sales_by_category_report(
    db: RetailTables, as_of: dt.date | str | None = None, trailing_year: bool = False
) -> DataFrame:
    """Sales per category of the category table; products without a valid category form one group.

    A category is a group when at least one product belongs to it; the
    uncategorised group has ``category_id`` NULL. Distinct orders are counted
    per group, so the rows cannot be summed from the per-product report.
    """
    products = _products_with_category(db)
    groups = products.groupBy("cat_key").agg(F.max("cat_name").alias("cat_name"))
    pairs = (
        sale_lines(db, as_of, trailing_year)
        .groupBy("product_id", "order_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    priced = join_splitting_hot_keys(
        pairs, products.select("product_id", "cat_key", "price"), "product_id", hot_products(db)
    )
    per_order = priced.groupBy("cat_key", "order_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("amount"),
    )
    measures = per_order.groupBy(F.col("cat_key").alias("m_key")).agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("order_id").alias("orders_count"),
        F.sum("amount").alias("total_amount"),
    )
    rows = groups.join(measures, groups.cat_key.eqNullSafe(measures.m_key), "left").select(
        F.col("cat_key").alias("category_id"),
        F.coalesce(F.col("cat_name"), F.lit(NO_CATEGORY)).alias("group_name"),
        _zero("total_quantity"),
        _zero("orders_count"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
    )
    return rows.orderBy(F.desc("total_quantity"), "group_name", F.asc_nulls_first("category_id"))


def sales_by_category(db: RetailTables) -> DataFrame:
    """Sales per category over all existing orders."""
    return sales_by_category_report(db)


def sales_by_category_last_year(db: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales per category over the trailing year ending on ``as_of``."""
    return sales_by_category_report(db, as_of, trailing_year=True)


def product_purchase_stats(db: RetailTables) -> DataFrame:
    """Per product, over every line that names it, whether or not the line's order exists."""
    measures = product_measures(unique_lines(db.order_items))
    rows = db.products.join(measures, "product_id", "left").select(
        "product_id",
        "product_name",
        _zero("total_quantity"),
        _zero("orders_count"),
        _amount().alias("total_amount"),
    )
    return rows.orderBy(F.desc("total_quantity"), F.asc_nulls_last("product_name"), "product_id")


def _store_or_customer_sales(
    db: RetailTables, key: str, as_of: dt.date | str | None, trailing_year: bool
) -> DataFrame:
    """Per store or customer: pieces, distinct orders and amount of the lines of its orders."""
    orders = qualifying_orders(db.shop_orders, as_of, trailing_year).where(F.col(key).isNotNull())
    lines = (
        db.order_items.repartition("order_id")
        .join(orders.select("order_id", key), "order_id")
        .dropDuplicates(["order_id", "item_id"])
    )
    per_pair = lines.groupBy(key, "order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    per_order = (
        join_splitting_hot_keys(per_pair, db.products.select("product_id", "price"), "product_id", hot_products(db))
        .groupBy(key, "order_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("quantity") * F.col("price")).alias("amount"),
        )
    )
    return per_order.groupBy(key).agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("order_id").alias("orders_count"),
        F.sum("amount").alias("total_amount"),
    )


def sales_by_store_report(
    db: RetailTables, as_of: dt.date | str | None = None, trailing_year: bool = False
) -> DataFrame:
    measures = _store_or_customer_sales(db, "store_id", as_of, trailing_year)
    rows = db.stores.join(measures, "store_id", "left").select(
        "store_id",
        "store_name",
        _zero("total_quantity"),
        _zero("orders_count"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
    )
    return rows.orderBy(F.desc("total_quantity"), "store_id")


def sales_by_store(db: RetailTables) -> DataFrame:
    """Sales per store of the store table over all orders; stores without sales show zeros."""
    return sales_by_store_report(db)


def sales_by_store_last_year(db: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales per store over the trailing year ending on ``as_of``."""
    return sales_by_store_report(db, as_of, trailing_year=True)


def customer_purchase_history(db: RetailTables) -> DataFrame:
    """Per customer: orders, first and last order date, pieces bought and amount at current prices."""
    orders = db.shop_orders.where(F.col("customer_id").isNotNull())
    order_stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    sales = _store_or_customer_sales(db, "customer_id", None, False).drop("orders_count")
    rows = (
        db.customers.select("customer_id", "surname")
        .join(order_stats, "customer_id", "left")
        .join(sales, "customer_id", "left")
        .select(
            "customer_id",
            "surname",
            _zero("orders_count"),
            "first_order_date",
            "last_order_date",
            _zero("total_quantity"),
            F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
        )
    )
    return rows.orderBy("customer_id")


def order_totals(db: RetailTables) -> DataFrame:
    """Every order with its line count, pieces and amount at current list prices."""
    lines = unique_lines(db.order_items.where(F.col("order_id").isNotNull()))
    per_order = (
        join_splitting_hot_keys(
            lines, db.products.select("product_id", "price"), "product_id", hot_products(db), how="left"
        )
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(F.col("quantity") * F.col("price")).alias("total_amount"),
        )
    )
    rows = db.shop_orders.join(per_order, "order_id", "left").select(
        "order_id",
        "order_date",
        "customer_id",
        "store_id",
        _zero("line_count"),
        _zero("total_quantity"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
    )
    return rows


def top_products_last_year(db: RetailTables, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` products with most pieces sold in the trailing year, ties to the lower product id.

    Products qualify with at least one sale line. The top ``k`` are taken with
    an ordered limit (a per-partition top-k merged on one task, never a full
    sort), and only those ``k`` rows are ranked and labelled.
    """
    measures = product_measures(sale_lines(db, as_of, trailing_year=True))
    sold = measures.join(db.products.select("product_id"), "product_id", "left_semi").select(
        "product_id", _zero("total_quantity"), _zero("orders_count")
    )
    top = sold.orderBy(F.desc("total_quantity"), "product_id").limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("total_quantity"), "product_id")).cast("int"),
    )
    rows = ranked.join(_products_with_category(db).select("product_id", "product_name", "cat_name"), "product_id")
    return rows.select(
        "rank",
        "product_id",
        "product_name",
        F.coalesce(F.col("cat_name"), F.lit(NO_CATEGORY)).alias("category_name"),
        "total_quantity",
        "orders_count",
    ).orderBy("rank")


def monthly_sales_by_store(db: RetailTables) -> DataFrame:
    """Per store of the store table and calendar month: pieces, orders with sales and amount.

    A month appears for a store when at least one sale line (existing order
    with a date, existing product) falls in it. Orders without a date or store
    belong to no row. The lines are shuffled once by order, the sums per
    (store, month, order, product) are joined with product prices, and the
    remaining aggregations are partial.
    """
    orders = db.shop_orders.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "store_id", F.trunc("order_date", "month").alias("month")
    )
    lines = (
        db.order_items.repartition("order_id")
        .join(orders, "order_id")
        .dropDuplicates(["order_id", "item_id"])
    )
    per_pair = lines.groupBy("store_id", "month", "order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    per_order = (
        join_splitting_hot_keys(per_pair, db.products.select("product_id", "price"), "product_id", hot_products(db))
        .groupBy("store_id", "month", "order_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("quantity") * F.col("price")).alias("amount"),
        )
    )
    measures = per_order.groupBy("store_id", "month").agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("order_id").alias("orders_count"),
        F.sum("amount").alias("total_amount"),
    )
    return (
        db.stores.select("store_id", "store_name")
        .join(measures, "store_id")
        .select(
            "store_id",
            "store_name",
            "month",
            _zero("total_quantity"),
            _zero("orders_count"),
            F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
        )
        .orderBy("store_id", "month")
    )


def sales_by_shipper(db: RetailTables) -> DataFrame:
    """Sales per shipper of the shipper table over all orders; products without a valid shipper form one group.

    Like the category report: one row per shipper that has at least one
    product, plus a group with ``shipper_id`` NULL for products whose shipper
    is NULL or dangling; distinct orders are counted per group.
    """
    shippers = db.shippers.select(F.col("shipper_id").alias("grp_key"), F.col("shipper_name").alias("grp_name"))
    products = db.products.join(shippers, F.col("shipper_id") == F.col("grp_key"), "left")
    groups = products.groupBy("grp_key").agg(F.max("grp_name").alias("grp_name"))
    pairs = sale_lines(db).groupBy("product_id", "order_id").agg(F.sum("quantity").alias("quantity"))
    per_order = (
        join_splitting_hot_keys(
            pairs, products.select("product_id", "grp_key", "price"), "product_id", hot_products(db)
        )
        .groupBy("grp_key", "order_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("price")).alias("amount"))
    )
    measures = per_order.groupBy(F.col("grp_key").alias("m_key")).agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("order_id").alias("orders_count"),
        F.sum("amount").alias("total_amount"),
    )
    rows = groups.join(measures, groups.grp_key.eqNullSafe(measures.m_key), "left").select(
        F.col("grp_key").alias("shipper_id"),
        F.col("grp_name").alias("shipper_name"),
        _zero("total_quantity"),
        _zero("orders_count"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
    )
    return rows.orderBy(F.desc("total_quantity"), F.asc_nulls_first("shipper_id"))


def dormant_customers(db: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Customers who ordered before the trailing year ending on ``as_of`` but not within it.

    Only orders dated up to ``as_of`` count. One row per such customer of the
    customer table, with the number of those orders and the date of the last
    one; the longest dormant come first.
    """
    end = as_of_column(as_of)
    orders = db.shop_orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= end))
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"), F.max("order_date").alias("last_order_date")
    )
    dormant = per_customer.where(F.col("last_order_date") < F.add_months(end, -12))
    return (
        db.customers.select("customer_id", "surname")
        .join(dormant, "customer_id")
        .select("customer_id", "surname", F.col("orders_count").cast("bigint"), "last_order_date")
        .orderBy("last_order_date", "customer_id")
    )


def basket_size_by_store(db: RetailTables) -> DataFrame:
    """Per store of the store table: orders with lines, and the average lines and pieces per such order.

    Lines are counted once per item id; NULL quantities add no pieces. The
    lines are shuffled once, by order, and summed per order inside that
    partitioning before the per-store aggregation, which is partial.
    """
    orders = db.shop_orders.where(F.col("store_id").isNotNull()).select("order_id", "store_id")
    lines = (
        db.order_items.repartition("order_id")
        .join(orders, "order_id")
        .dropDuplicates(["order_id", "item_id"])
    )
    per_order = lines.groupBy("store_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("pieces")
    )
    per_store = per_order.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders_with_lines"),
        F.sum("lines").alias("lines"),
        F.sum("pieces").alias("pieces"),
    )
    return (
        db.stores.select("store_id", "store_name")
        .join(per_store, "store_id")
        .select(
            "store_id",
            "store_name",
            F.col("orders_with_lines").cast("bigint"),
            (F.col("lines") / F.col("orders_with_lines")).alias("avg_lines"),
            (F.col("pieces") / F.col("orders_with_lines")).alias("avg_pieces"),
        )
        .orderBy("store_id")
    )
