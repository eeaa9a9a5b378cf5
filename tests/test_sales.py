from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from tillroll.operators import sales_sql
from tillroll.plans import jobs

CASES = [
    (jobs.sales_by_product_last_year_job, sales_sql.SALES_BY_PRODUCT_LAST_YEAR_SQL),
    (jobs.sales_by_product_job, sales_sql.SALES_BY_PRODUCT_SQL),
    (jobs.sales_by_category_job, sales_sql.SALES_BY_CATEGORY_SQL),
    (jobs.sales_by_category_last_year_job, sales_sql.SALES_BY_CATEGORY_LAST_YEAR_SQL),
    (jobs.product_purchase_stats_job, sales_sql.PRODUCT_PURCHASE_STATS_SQL),
    (jobs.sales_by_store_job, sales_sql.SALES_BY_STORE_SQL),
    (jobs.sales_by_store_last_year_job, sales_sql.SALES_BY_STORE_LAST_YEAR_SQL),
    (jobs.customer_purchase_history_job, sales_sql.CUSTOMER_PURCHASE_HISTORY_SQL),
    (jobs.order_totals_job, sales_sql.ORDER_TOTALS_SQL),
    (jobs.top_products_last_year_job, sales_sql.TOP_PRODUCTS_LAST_YEAR_SQL),
    (jobs.monthly_sales_by_store_job, sales_sql.MONTHLY_SALES_BY_STORE_SQL),
    (jobs.sales_by_shipper_job, sales_sql.SALES_BY_SHIPPER_SQL),
    (jobs.dormant_customers_job, sales_sql.DORMANT_CUSTOMERS_SQL),
    (jobs.basket_size_by_store_job, sales_sql.BASKET_SIZE_BY_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_reports_match_reference_sql(spark, root, job, sql):
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want, ordered=job is not jobs.order_totals_job)
