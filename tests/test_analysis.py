"""Analysis jobs against reference SQL, and their edge cases on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_root
from tillroll.operators import baskets, classes, forecast
from tillroll.sources.tables import read_tables


def retail(spark, lines, prices):
    """Tables with the given ``(order_id, product_id)`` lines and product prices."""
    db = read_tables(spark, data_root("odd"))
    items = spark.createDataFrame([(i, 1, product, order) for i, (order, product) in enumerate(lines)], db.order_items.schema)
    orders = spark.createDataFrame([(order, None, None, None) for order in {order for order, _ in lines}], db.shop_orders.schema)
    products = spark.createDataFrame([(i, "p", price, None, None, None) for i, price in prices.items()], db.products.schema)
    return db.with_tables(order_items=items, shop_orders=orders, products=products)


def test_large_orders_are_paired_in_blocks(spark):
    from decimal import Decimal

    lines = [(1, p) for p in range(40)] + [(2, 3), (2, 39), (2, 39), (3, 7), (4, 99), (4, 5)]
    db = retail(spark, lines, {p: Decimal(1) for p in range(40)})
    whole, dealt = (sorted(map(tuple, baskets.products_bought_together(db, size).collect())) for size in (1000, 7))
    assert whole == dealt and len(whole) == 40 * 39 // 2
    assert (3, 39, 2, 2, 2) in whole and (5, 7, 1, 2, 2) in whole


def test_classes_at_the_exact_limits(spark):
    from decimal import Decimal

    prices = {1: "50", 2: "30", 3: "7.5", 4: "7.5", 5: "5", 6: "0", 7: "-3", 8: None}
    db = retail(spark, [(1, p) for p in prices], {p: v and Decimal(v) for p, v in prices.items()})
    found = {r.product_id: (r.abc_class, r.amount_before) for r in classes.product_abc_classes(db).collect()}
    assert found == {1: ("A", 0), 2: ("A", 50), 3: ("B", 80), 4: ("B", Decimal("87.5")), 5: ("C", 95), 6: ("C", None), 7: ("C", None), 8: ("C", None)}


def test_phone_numbers_are_read_however_written(spark):
    # Made-up numbers.
    phones = ["+7 (912) 555-01-02", "89125550102", "912 555 01 02 доб. 5", "9125550102", "8-800", "8800", "ext 1", "é1", "", None, "٣1", "1", "+7912555010", "7912555010"]
    rows = [(i, None, None, None, phone) for i, phone in enumerate(phones)]
    got = classes.duplicate_customers(spark.createDataFrame(rows, "customer_id long, surname string, first_name string, patronymic string, customers_phone string"))
    assert {r.customer_id: (r.phone_number, r.customers_sharing, r.first_customer_id) for r in got.collect()} == {
        **{i: ("9125550102", 4, 0) for i in range(4)}, 4: ("8800", 2, 4), 5: ("8800", 2, 4), 10: ("1", 2, 10), 11: ("1", 2, 10),
        12: ("7912555010", 2, 12), 13: ("7912555010", 2, 12),
    }


def test_forecast_beats_last_year_and_ignores_later_orders(spark):
    db = read_tables(spark, data_root("sf0.1"))
    start = dt.date(2024, 10, 1)
    expected = {(r.store_id, r.forecast_month): r.expected_orders for r in forecast.forecast_store_orders(db.stores, db.shop_orders, start).collect()}
    counts = db.shop_orders.where("order_date >= '2023-10-01'").selectExpr("store_id", "trunc(order_date, 'month') m").groupBy("store_id", "m").count().collect()
    real = {(r.store_id, r.m): r["count"] for r in counts}
    error = sum(abs(real.get(k, 0) - v) for k, v in expected.items())
    plain = sum(abs(real.get(k, 0) - real.get((k[0], k[1].replace(year=2023)), 0)) for k in expected)
    assert len(expected) == 3 * db.stores.count() and min(expected.values()) >= 0
    assert error <= 0.95 * plain
    earlier = forecast.forecast_store_orders(db.stores, db.shop_orders.where("order_date < '2024-10-01'"), start)
    assert {(r.store_id, r.forecast_month): r.expected_orders for r in earlier.collect()} == expected
