"""Scheduled lake jobs: loading, data quality, export, snapshots and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, directory, export, quality, sales
from tillroll.session import scratch_path
from tillroll.sources.loader import load_retail_tables
from tillroll.schema import PRODUCTS
from tillroll.sources.sinks import SnapshotStore, write_each
from tillroll.sources.sql import sql_query
from tillroll.sources.tables import read_changes, read_tables

# Title and column headers of the exported sales-by-category report.
SALES_BY_CATEGORY_TITLE = "Продажи по категориям"
SALES_BY_CATEGORY_COLUMNS = ["group_name", "total_quantity", "orders_count", "total_amount"]
SALES_BY_CATEGORY_LABELS = ["Категория", "Продано, шт.", "Заказов", "Сумма"]

# The ad-hoc statement the SQL job runs: orders and pieces per store since a date.
# A line may be delivered more than once and counts once.
STORE_ACTIVITY_SQL = """
SELECT o.store_id, COUNT(DISTINCT o.order_id) AS orders, CAST(SUM(li.quantity) AS BIGINT) AS pieces
FROM shop_orders o JOIN (SELECT DISTINCT * FROM order_items) li ON li.order_id = o.order_id
WHERE o.order_date >= ? AND o.store_id IS NOT NULL
GROUP BY o.store_id
ORDER BY o.store_id
"""
STORE_ACTIVITY_SINCE = dt.date(2024, 1, 1)


def load_retail_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return load_retail_tables(spark, root, scratch_path(spark, "lake"))


def dedupe_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_order_items(read_tables(spark, root).order_items)


def orphan_keys_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_keys_report(read_tables(spark, root))


def approx_orders_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_orders_per_product(read_tables(spark, root).order_items)


def approx_customers_per_store_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_customers_per_store(read_tables(spark, root).shop_orders)


def format_report_cells_job(spark: SparkSession, root: str) -> DataFrame:
    report = catalog.orders_report(read_tables(spark, root))
    return export.format_cells(report, key="order_id").orderBy("order_id")


def export_report_html_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales by category over all orders as escaped HTML rows; the titled pages are written too.

    The report is computed once and stored; the pages and the returned rows
    are both rendered from the stored copy.
    """
    report = sales.sales_by_category(read_tables(spark, root))
    order = [F.desc("total_quantity"), F.asc("group_name"), F.asc_nulls_first("category_id")]
    out = scratch_path(spark, "sales_by_category")
    stored = export.store_in_order(report, order, f"{out}/rows")
    export.export_report_html(
        spark, stored, SALES_BY_CATEGORY_TITLE, SALES_BY_CATEGORY_COLUMNS, SALES_BY_CATEGORY_LABELS, f"{out}/html"
    )
    return stored.select("category_id", export.html_row(stored, SALES_BY_CATEGORY_COLUMNS).alias("row_html"))


def write_table_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Persist the products table as a new snapshot and return what the next read sees."""
    store = SnapshotStore(spark, scratch_path(spark, "snapshots"))
    store.write("products", read_tables(spark, root).products)
    return store.read("products", PRODUCTS)


def run_sql_query_job(spark: SparkSession, root: str) -> DataFrame:
    return sql_query(spark, read_tables(spark, root), STORE_ACTIVITY_SQL, [STORE_ACTIVITY_SINCE])


def apply_directory_changes_job(spark: SparkSession, root: str) -> DataFrame:
    db = read_tables(spark, root)
    result = directory.apply_directory_changes(db, read_changes(spark, root, "directory_changes"))
    out = scratch_path(spark, "apply_directory_changes")
    names = ["categories", "customers", "shippers", "storages", "stores", "products", "shop_orders", "order_items"]
    tables = write_each(
        spark, {**{n: result.db.table(n) for n in names}, "outcomes": result.outcomes}, out
    )
    return tables["outcomes"].orderBy("seq")
