from __future__ import annotations

import glob
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows
from test_plans import plan_text
from tillroll.operators.export import html_pages, store_in_order
from tillroll.plans import analyst_reports, jobs, lake_sql
from tillroll.sources.sinks import SnapshotStore


REPORTS = {
    jobs.sales_by_product_job: "Sales by product",
    jobs.sales_by_product_last_year_job: "Sales by product, twelve months to 2024-02-29",
    jobs.sales_by_category_job: "Sales by category",
    jobs.sales_by_category_last_year_job: "Sales by category, twelve months to 2024-02-29",
    jobs.product_purchase_stats_job: "Purchases per product",
    jobs.category_value_job: "Catalogue value per category",
    jobs.products_by_price_job: "Products by price",
    jobs.products_ordered_last_year_job: None,
    jobs.orders_report_job: "Orders",
    jobs.orders_view_job: "Latest orders",
    jobs.manager_orders_view_job: None,
}


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_report_jobs_export_all_rows_in_order(spark, monkeypatch, job):
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-export-"), "report")
    monkeypatch.setattr(jobs, "scratch_path", lambda spark, purpose: out)
    rows = job(spark, data_root("sf0.001")).collect()
    pages = sorted(glob.glob(os.path.join(out, "html", "*.txt")))
    body = "".join(open(page, encoding="utf-8").read() for page in pages)
    assert body.startswith("<!DOCTYPE html>") and f"<title>{REPORTS[job] or ''}" in body
    cells = re.findall(r"<tr><td>(.*?)</td>", body, re.S)
    assert len(cells) == len(rows)
    assert len(pages) == max(1, -(-len(rows) // 1000)) == body.count("<!DOCTYPE html>")
    assert [c for c in cells if c.isdigit()] == [str(r[0]) for r, c in zip(rows, cells) if c.isdigit()]
    assert not re.search("<(?!/?(!DOCTYPE|html|head|meta|title|body|h1|table|tr|td|th)[ >])", body)


def test_snapshots_never_overwrite_and_survive_a_failed_write(spark):
    base = tempfile.mkdtemp(prefix="tillroll-snap-")
    store = SnapshotStore(spark, base)
    first = spark.createDataFrame([(1, "a")], "k BIGINT, v STRING")
    second = spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, v STRING")
    store.write("t", first)
    store.write("t", second)
    # A write that died half-way: its folder exists but was never committed.
    os.makedirs(os.path.join(base, "t", "v=2"))
    assert store.versions("t") == [0, 1]
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    store.write("t", first)
    assert store.versions("t") == [0, 1, 3]
    assert store.read("t").count() == 1


def test_analyst_reports_are_published_with_their_headings(spark, root):
    out = tempfile.mkdtemp(prefix="tillroll-analyst-")
    got = spark_rows(analyst_reports.publish_analyst_reports_job(spark, root, out))
    assert_same_rows(got, duck_rows(duck(root), lake_sql.PUBLISH_ANALYST_REPORTS_SQL), ordered=False)
    for title, folder, _, _, labels in analyst_reports.REPORTS:
        body = "".join(open(page, encoding="utf-8").read() for page in sorted(glob.glob(f"{out}/{folder}/html/*.txt")))
        assert f"<title>{title}</title>" in body and "".join(f"<th>{label}</th>" for label in labels.values()) in body
        assert re.findall("<tr><td>.*?</tr>", body, re.S) == [html for report, html in got if report == title]


def test_pages_are_shuffled_as_rows_and_only_once(spark):
    rows = spark.range(2500).select("id", F.when(F.col("id") % 2 == 0, F.lit("a & b")).alias("name"))
    stored = store_in_order(rows, [F.desc("id")], os.path.join(tempfile.mkdtemp(prefix="tillroll-pages-"), "rows"))
    pages = html_pages(spark, stored, "Made up", ["id", "name"], ["No.", "Name"])
    plan = plan_text(pages, "simple")
    assert plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning(_page" not in plan
    bodies = [re.findall("<tr><td>(.*?)</td><td>(.*?)</td></tr>", page.value) for page in pages.collect()]
    assert [len(body) for body in bodies] == [1000, 1000, 500]
    assert sum(bodies, []) == [(str(i), "" if i % 2 else "a &amp; b") for i in reversed(range(2500))]


def test_an_empty_report_says_so_in_one_cell(spark):
    out = tempfile.mkdtemp(prefix="tillroll-empty-")
    jobs.exported(spark, spark.createDataFrame([], "a int, b int"), "Empty", [F.asc("a")], out, {"a": "A", "b": "B"})
    (page,) = glob.glob(f"{out}/html/*.txt")
    assert '<tr><td colspan="2">Нет данных</td></tr>' in open(page, encoding="utf-8").read()
