from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from tillroll.plans import lake
from tillroll.plans import lake_sql as q

CASES = [
    (lake.dedupe_order_items_job, q.DEDUPE_ORDER_ITEMS_SQL, False),
    (lake.orphan_keys_report_job, q.ORPHAN_KEYS_REPORT_SQL, True),
    (lake.format_report_cells_job, q.FORMAT_REPORT_CELLS_SQL, True),
    (lake.export_report_html_job, q.EXPORT_REPORT_HTML_SQL, False),
    (lake.write_table_snapshot_job, q.WRITE_TABLE_SNAPSHOT_SQL, False),
    (lake.load_retail_tables_job, q.LOAD_RETAIL_TABLES_SQL, True),
    (lake.run_sql_query_job, q.RUN_SQL_QUERY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_lake_jobs_match_reference_sql(spark, root, job, sql, ordered):
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want, ordered=ordered)


def _within(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 1


def test_approx_orders_per_product_close_to_exact(spark, root):
    con = duck(root)
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in con.execute(
            "SELECT product_id, COUNT(DISTINCT item_id), COUNT(DISTINCT order_id) FROM order_items "
            "WHERE product_id IS NOT NULL GROUP BY product_id"
        ).fetchall()
    )
    got = lake.approx_orders_per_product_job(spark, root).collect()
    assert {r.product_id for r in got} == set(exact)
    for r in got:
        lines, orders = exact[r.product_id]
        assert r.exact_lines == lines
        assert _within(r.orders_estimate, orders), (r, orders)


def test_approx_customers_per_store_close_to_exact(spark, root):
    con = duck(root)
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in con.execute(
            "SELECT store_id, COUNT(*), COUNT(DISTINCT customer_id) FROM shop_orders "
            "WHERE store_id IS NOT NULL GROUP BY store_id"
        ).fetchall()
    )
    got = lake.approx_customers_per_store_job(spark, root).collect()
    assert {r.store_id for r in got} == set(exact)
    for r in got:
        orders, customers = exact[r.store_id]
        assert r.orders == orders
        assert _within(r.customers_estimate, customers), (r, customers)
