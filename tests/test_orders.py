"""The order browser's settings beyond the scheduled defaults."""

from __future__ import annotations

from tillroll.operators import orders, relations, search
from tillroll.sources.tables import read_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_show_all_equals_the_resolved_order_list(spark, root):
    db = read_tables(spark, root)
    assert rows(orders.orders_view(db, show_all=True)) == rows(relations.orders_resolved(db))


def test_empty_search_keeps_every_order(spark, root):
    db = read_tables(spark, root)
    assert search.search_orders_by_surname(db, "  ").count() == db.shop_orders.count()


def test_a_text_that_is_not_a_number_searches_surnames_only(spark, root):
    db = read_tables(spark, root)
    assert rows(search.search_orders_by_number(db, "ова")) == rows(search.search_orders_by_surname(db, "ова"))


def test_order_numbers_are_ascii_digits_that_fit():
    assert search.as_order_number(" 42 ") == 42
    assert search.as_order_number("²") is None
    assert search.as_order_number("٤٢") is None
    assert search.as_order_number("9223372036854775808") is None
    assert search.as_order_number("-4") is None


def test_scoped_count_matches_the_view(spark, root):
    db = read_tables(spark, root)
    view = orders.orders_view(db, store_id=1, k=5)
    count = orders.orders_count(db, store_id=1, k=5).first()[0]
    assert count == view.count() <= 5
