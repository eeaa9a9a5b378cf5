"""Cascades and the order editor's save on small made-up tables with awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import cascade, order_save
from tillroll.operators.changes import insert_rows, update_rows
from tillroll.schema import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEM_CHANGES,
    ORDER_ITEMS,
    PRODUCTS,
    SHIPPERS,
    SHOP_ORDERS,
    STORAGES,
    STORES,
)
from tillroll.sources.tables import RetailTables

D = dt.date
T = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def db(spark):
    # Made-up shop: product 3 sits in storage 2 and is on a line; product 4 in storage 3 is not.
    return RetailTables(
        categories=spark.createDataFrame([(1, "Dairy")], CATEGORIES),
        shippers=spark.createDataFrame([(1, "North", None)], SHIPPERS),
        storages=spark.createDataFrame([(1, "Dock"), (2, "Mill"), (3, "Yard")], STORAGES),
        stores=spark.createDataFrame([(1, "Central", None), (2, "East", None)], STORES),
        customers=spark.createDataFrame([(1, "Ivanova", None, None, None)], CUSTOMERS),
        products=spark.createDataFrame(
            [(1, "Milk", None, 1, 1, 1), (3, "Bread", None, 1, 1, 2), (4, "Salt", None, 1, 1, 3), (5, "Tea", None, 1, 1, 3)],
            PRODUCTS,
        ),
        shop_orders=spark.createDataFrame(
            [(10, D(2024, 1, 1), 1, 1), (11, None, 1, 2), (12, D(2024, 1, 2), None, None)], SHOP_ORDERS
        ),
        order_items=spark.createDataFrame(
            [(100, 1, 1, 10), (100, 1, 1, 10), (101, 2, 3, 11), (102, None, 1, 12), (103, 1, 1, 99)],
            ORDER_ITEMS,
        ),
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_storages_cascade_blocked_absent_and_free(spark, db):
    keys = spark.createDataFrame([(2,), (3,), (7,), (3,)], "storage_id BIGINT")
    result = cascade.delete_storages_cascade(db, keys)
    assert rows(result.removed) == [
        ("products", 4, "deleted"),
        ("products", 5, "deleted"),
        ("storages", 2, "blocked"),
        ("storages", 3, "deleted"),
    ]
    assert rows(result.db.storages) == [(1, "Dock"), (2, "Mill")]
    assert [r[0] for r in rows(result.db.products)] == [1, 3]


def test_stores_cascade_takes_orders_and_their_lines(spark, db):
    keys = spark.createDataFrame([(2,), (5,)], "store_id BIGINT")
    result = cascade.delete_stores_cascade(db, keys)
    assert rows(result.removed) == [("order_items", 101), ("shop_orders", 11), ("stores", 2)]
    assert [r[0] for r in rows(result.db.shop_orders)] == [10, 12]
    assert {r[0] for r in rows(result.db.order_items)} == {100, 102, 103}


def test_save_orders_with_lines_small_story(spark, db):
    order_changes = spark.createDataFrame(
        [
            (1, "insert", -1, None, 1, 1, T),  # new order 13, dated today
            (2, "delete", 10, None, None, None, T),  # takes line 100 with it
            (3, "update", 77, D(2024, 5, 5), 1, 1, T),  # absent
            (1, "insert", -1, None, 1, 1, T),  # re-sent copy of seq 1
        ],
        ORDER_CHANGES,
    )
    line_changes = spark.createDataFrame(
        [
            (1, "insert", None, None, 3, -1, T),  # onto new order 13, one piece
            (2, "update", 100, 5, 1, 12, T),  # line of the deleted order: absent
            (3, "insert", None, 2, 42, 12, T),  # unknown product
            (4, "update", 102, 7, 3, 12, T),
            (5, "delete", 103, None, None, None, T),
            (6, "insert", None, 4, 1, 10, T),  # order 10 is gone
        ],
        ORDER_ITEM_CHANGES,
    )
    saved = order_save.save_orders_with_lines(db, order_changes, line_changes, D(2025, 1, 1))
    assert rows(saved.db.shop_orders) == [(11, None, 1, 2), (12, D(2024, 1, 2), None, None), (13, D(2025, 1, 1), 1, 1)]
    assert rows(saved.db.order_items) == [(101, 2, 3, 11), (102, 7, 3, 12), (104, 1, 3, 13)]
    rejected = {(r.table_name, r.seq): r.reason for r in saved.rejected.collect()}
    assert rejected == {
        ("shop_orders", 3): "absent",
        ("order_items", 2): "absent",
        ("order_items", 3): "no product",
        ("order_items", 6): "no order",
    }


def test_generic_delete_matches_the_storage_cascade(spark, db):
    keys = spark.createDataFrame([(2,), (3,), (7,)], "storage_id BIGINT")
    generic = cascade.delete_rows(db, "storages", keys)
    specific = cascade.delete_storages_cascade(db, keys)
    assert rows(generic.removed) == rows(specific.removed)
    assert rows(generic.db.products) == rows(specific.db.products)


def test_generic_delete_of_stores_takes_orders_and_lines(spark, db):
    keys = spark.createDataFrame([(2,), (5,)], "store_id BIGINT")
    generic = cascade.delete_rows(db, "stores", keys)
    specific = cascade.delete_stores_cascade(db, keys)
    assert sorted(r[:2] for r in rows(generic.removed)) == rows(specific.removed)
    assert rows(generic.db.order_items) == rows(specific.db.order_items)


def test_generic_delete_restricts_referenced_products(spark, db):
    keys = spark.createDataFrame([(1,), (4,)], "product_id BIGINT")
    result = cascade.delete_rows(db, "products", keys)
    assert rows(result.removed) == [("products", 1, "blocked"), ("products", 4, "deleted")]


def test_insert_and_patch_update(spark, db):
    new = spark.createDataFrame([(20, "Yard 2"), (10, None)], "seq BIGINT, storage_address STRING")
    grown = insert_rows(db.storages, "storage_id", new)
    assert rows(grown) == [(1, "Dock"), (2, "Mill"), (3, "Yard"), (4, None), (5, "Yard 2")]
    patch = spark.createDataFrame([(1, None), (9, "nowhere")], "storage_id BIGINT, storage_address STRING")
    assert rows(update_rows(db.storages, "storage_id", patch)) == [(1, None), (2, "Mill"), (3, "Yard")]


def test_new_line_keys_follow_the_largest_key_given(spark, db):
    # Made-up session: the order holding the largest line id is deleted first.
    orders = db.shop_orders.unionByName(spark.createDataFrame([(20, None, 1, 1)], SHOP_ORDERS))
    items = db.order_items.unionByName(spark.createDataFrame([(500, 1, 1, 20)], ORDER_ITEMS))
    session = db.with_tables(shop_orders=orders, order_items=items)
    order_changes = spark.createDataFrame([(1, "delete", 20, None, None, None, T)], ORDER_CHANGES)
    line_changes = spark.createDataFrame([(1, "insert", None, 2, 1, 12, T)], ORDER_ITEM_CHANGES)
    saved = order_save.save_orders_with_lines(session, order_changes, line_changes, D(2025, 1, 1))
    keys = {r.item_id for r in saved.db.order_items.collect()}
    assert 500 not in keys and 501 in keys
