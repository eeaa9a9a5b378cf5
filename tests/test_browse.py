from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from tillroll.operators import browse_sql as q
from tillroll.plans import jobs

CASES = [
    (jobs.products_resolved_job, q.PRODUCTS_RESOLVED_SQL),
    (jobs.orders_resolved_job, q.ORDERS_RESOLVED_SQL),
    (jobs.order_lines_job, q.ORDER_LINES_SQL),
    (jobs.category_products_job, q.CATEGORY_PRODUCTS_SQL),
    (jobs.shipper_products_job, q.SHIPPER_PRODUCTS_SQL),
    (jobs.storage_products_job, q.STORAGE_PRODUCTS_SQL),
    (jobs.store_orders_job, q.STORE_ORDERS_SQL),
    (jobs.order_customer_phone_job, q.ORDER_CUSTOMER_PHONE_SQL),
    (jobs.product_picker_job, q.PRODUCT_PICKER_SQL),
    (jobs.product_key_choices_job, q.PRODUCT_KEY_CHOICES_SQL),
    (jobs.lookup_products_by_key_job, q.LOOKUP_PRODUCTS_BY_KEY_SQL),
    (jobs.browse_customers_job, q.BROWSE_CUSTOMERS_SQL),
    (jobs.search_products_job, q.SEARCH_PRODUCTS_SQL),
    (jobs.search_categories_job, q.SEARCH_CATEGORIES_SQL),
    (jobs.search_customers_by_phone_job, q.SEARCH_CUSTOMERS_BY_PHONE_SQL),
    (jobs.search_shippers_job, q.SEARCH_SHIPPERS_SQL),
    (jobs.search_storages_job, q.SEARCH_STORAGES_SQL),
    (jobs.search_stores_job, q.SEARCH_STORES_SQL),
    (jobs.products_by_shipper_name_job, q.PRODUCTS_BY_SHIPPER_NAME_SQL),
    (jobs.search_orders_by_surname_job, q.SEARCH_ORDERS_BY_SURNAME_SQL),
    (jobs.search_orders_by_number_job, q.SEARCH_ORDERS_BY_NUMBER_SQL),
    (jobs.orders_scope_job, q.ORDERS_SCOPE_SQL),
    (jobs.latest_orders_job, q.LATEST_ORDERS_SQL),
    (jobs.orders_view_job, q.ORDERS_VIEW_SQL),
    (jobs.manager_orders_view_job, q.MANAGER_ORDERS_VIEW_SQL),
    (jobs.orders_count_job, q.ORDERS_COUNT_SQL),
    (jobs.next_order_id_job, q.NEXT_ORDER_ID_SQL),
    (jobs.category_value_job, q.CATEGORY_VALUE_SQL),
    (jobs.products_by_price_job, q.PRODUCTS_BY_PRICE_SQL),
    (jobs.products_ordered_last_year_job, q.PRODUCTS_ORDERED_LAST_YEAR_SQL),
    (jobs.orders_report_job, q.ORDERS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_browsers_and_reports_match_reference_sql(spark, root, job, sql):
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert len(got) > 0
    assert_same_rows(got, want, ordered=True)
