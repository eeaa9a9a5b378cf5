"""Classes of products and customers by what they bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.joins import hot_keys, join_splitting_hot_keys
from tillroll.operators.positions import running_sum
from tillroll.operators.sales import product_measures, sale_lines
from tillroll.schema import AMOUNT
from tillroll.sources.tables import RetailTables

# Products with less than the first share of all sales before them are class A, less than the second B.
A_PERCENT = 80
B_PERCENT = 95
SCORES = 5


def product_abc_classes(db: RetailTables) -> DataFrame:
    """Every product with its sales at current prices, what the products before it bring, and its class.

    Products are ranked by their amount, ties by id. Those without a positive
    amount are class C and have no ``amount_before``.
    """
    measures = product_measures(sale_lines(db))
    amount = F.coalesce(F.col("price") * F.col("total_quantity"), F.lit(0)).cast(AMOUNT).alias("total_amount")
    totals = db.products.join(measures, "product_id", "left").select("product_id", amount)
    ranked = running_sum(totals.where("total_amount > 0"), [F.desc("total_amount"), F.asc("product_id")], "total_amount", "amount_before", "amount_all")
    below = lambda percent: F.col("amount_before") * 100 < F.col("amount_all") * percent
    classes = ranked.select(
        "product_id", "total_amount", F.col("amount_before").cast(AMOUNT).alias("amount_before"), F.when(below(A_PERCENT), "A").when(below(B_PERCENT), "B").otherwise("C").alias("abc_class")
    )
    rest = totals.where("total_amount <= 0").select("product_id", "total_amount", F.lit(None).cast(AMOUNT).alias("amount_before"), F.lit("C").alias("abc_class"))
    return classes.unionByName(rest)


def phone_number(phone: Column) -> Column:
    """The digits before the first letter, without the leading 7 or 8 of a full number; NULL if there are none."""
    digits = F.regexp_replace(F.regexp_extract(phone, r"^\P{L}*", 0), "[^0-9]", "")
    national = F.when(digits.rlike("^[78][0-9]{10}$"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(national != "", national)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers whose phone number others have too, however it is written, with the number of sharers and the first of them.

    Numbers are counted before customers meet them, and very common ones are
    joined where the customers are, so no task gets all who share a number.
    """
    numbered = customers.select("customer_id", "surname", phone_number(F.col("customers_phone")).alias("phone_number")).where(F.col("phone_number").isNotNull())
    shared = numbered.groupBy("phone_number").agg(F.count("*").alias("customers_sharing"), F.min("customer_id").alias("first_customer_id")).where("customers_sharing > 1")
    found = join_splitting_hot_keys(numbered, shared, "phone_number", hot_keys(numbered, "phone_number"))
    return found.select("customer_id", "surname", "phone_number", "customers_sharing", "first_customer_id")


def score(measures: DataFrame, value: str, name: str, customers: Column) -> DataFrame:
    """Each distinct ``value`` with ``name``: 1 for the smallest fifth of the customers, up to 5 for the largest."""
    counts = measures.groupBy(value).agg(F.count("*").alias("_n"))
    below = running_sum(counts, [F.asc(value)], "_n", "_worse", "_all")
    return below.select(value, (1 + F.floor(SCORES * F.col("_worse") / customers)).cast("int").alias(name))


def customer_rfm_scores(db: RetailTables, as_of: dt.date) -> DataFrame:
    """Customers with orders up to ``as_of``: how recently, how often and for how much they bought, each scored from 1 to 5.

    A score counts the customers who do strictly worse, so equal ones score alike.
    """
    orders = db.shop_orders.where(F.col("order_date") <= F.lit(as_of)).join(db.customers.select("customer_id"), "customer_id", "left_semi")
    lines = db.order_items.repartition("order_id").join(orders.select("order_id"), "order_id", "left_semi").dropDuplicates(["order_id", "item_id"])
    pieces = lines.groupBy("product_id", "order_id").agg(F.sum("quantity").alias("quantity")).where(F.col("product_id").isNotNull())
    priced = join_splitting_hot_keys(pieces, db.products.select("product_id", "price"), "product_id", hot_keys(db.order_items, "product_id"))
    amounts = priced.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("amount"))
    measures = (
        orders.join(amounts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
        )
        .withColumn("_fresh", -F.col("recency_days"))
        .checkpoint()
    )
    customers = measures.agg(F.count("*")).scalar()
    for value, name in (("_fresh", "recency_score"), ("orders_count", "frequency_score"), ("total_amount", "amount_score")):
        measures = measures.join(score(measures, value, name, customers), value)
    return measures.select("customer_id", "recency_days", "orders_count", "total_amount", "recency_score", "frequency_score", "amount_score")


def customer_retention(db: RetailTables) -> DataFrame:
    """Per month of first orders, how many of its customers order again so many months later."""
    month = F.trunc("order_date", "month").alias("month")
    orders = db.shop_orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).select("customer_id", month).distinct()
    known = orders.join(db.customers.select("customer_id"), "customer_id", "left_semi")
    # At most one row per customer and month is left, so a customer's rows fit any task.
    cohorts = known.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = cohorts.groupBy("cohort_month", later).agg(F.count("*").alias("active_customers"))
    sizes = active.where("months_later = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month")
