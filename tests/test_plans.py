"""Physical plans: what must never appear, and what must reach the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tillroll.plans import jobs, lake

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

REPORT_JOBS = [
    fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == jobs.__name__
] + [lake.dedupe_order_items_job, lake.orphan_keys_report_job, lake.approx_orders_per_product_job]


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(autouse=True)
def unstored_reports(monkeypatch):
    """Show the reports' own plans, not the scan of the stored copy."""
    monkeypatch.setattr(jobs, "exported", lambda spark, report, *rest: report)


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_no_python_rows_and_no_cartesian_products(spark, root, job):
    text = plan_text(job(spark, root))
    for node in FORBIDDEN:
        assert node not in text, node


def test_flagship_pushes_the_period_and_prunes_columns(spark, root):
    text = plan_text(jobs.sales_by_product_last_year_job(spark, root))
    assert "GreaterThanOrEqual(order_date,2023-02-28)" in text
    assert "LessThanOrEqual(order_date,2024-02-29)" in text
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in text
    assert "ReadSchema: struct<item_id:bigint,quantity:int,product_id:bigint,order_id:bigint>" in text


@pytest.mark.parametrize("job, column", [(jobs.orders_report_job, "order_date"), (jobs.products_by_price_job, "price")])
def test_label_joins_read_the_main_table_once(spark, root, job, column):
    scans = [line for line in plan_text(job(spark, root)).splitlines() if line.startswith("ReadSchema") and f"{column}:" in line]
    assert len(scans) == 1
