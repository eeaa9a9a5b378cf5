"""Closing a business day: later steps see earlier ones, and readers see whole runs only."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import data_root
from tillroll.operators.changes import apply_product_changes
from tillroll.operators.directory import apply_directory_changes
from tillroll.operators.order_save import save_orders_with_lines
from tillroll.plans.business_day import close_business_day_job
from tillroll.plans.jobs import TODAY
from tillroll.schema import RETAIL_TABLES
from tillroll.sources.sinks import latest_run, publish_run
from tillroll.sources.tables import read_changes, read_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_day_is_saved_step_by_step_and_reported(spark):
    root, out = data_root("odd"), tempfile.mkdtemp(prefix="tillroll-days-")
    refused = close_business_day_job(spark, root, out)
    run = latest_run(spark, out)
    saved = read_tables(spark, run)

    changes = {name: read_changes(spark, root, f"{name}_changes") for name in ("directory", "product", "order", "order_item")}
    first = apply_directory_changes(read_tables(spark, root), changes["directory"]).db
    second = first.with_tables(products=apply_product_changes(first.products, first.order_items, changes["product"]).table)
    third = save_orders_with_lines(second, changes["order"], changes["order_item"], TODAY)
    for name in RETAIL_TABLES:
        assert rows(saved.table(name)) == rows(third.db.table(name)), name
    assert {r.table_name for r in refused.collect()} >= {"products", "shop_orders", "order_items", "stores"}
    assert refused.where("reason is null").count() == 0
    reports = os.path.join(run.removeprefix("file:"), "reports")
    assert sorted(os.listdir(reports)) == ["sales_by_category", "sales_by_product", "sales_by_store"]
    assert spark.read.parquet(f"{reports}/sales_by_product/rows").count() == saved.products.count()


def test_a_run_stopped_between_two_tables_leaves_the_old_state(spark):
    base = tempfile.mkdtemp(prefix="tillroll-runs-")
    good = spark.createDataFrame([(1,)], "k long")
    assert latest_run(spark, base) is None
    first = publish_run(spark, {"a": good, "b": good}, base)
    with pytest.raises(Exception, match="stop"):
        publish_run(spark, {"a": good.union(good), "b": good.selectExpr("raise_error('stop') AS k")}, base)
    assert latest_run(spark, base).endswith(first)
    assert publish_run(spark, {"a": good}, base).endswith("run=2") and latest_run(spark, base).endswith("run=2")
