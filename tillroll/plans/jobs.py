"""Scheduled jobs: each reads the retail tables under ``root`` and returns its result.

A job pins the parameters a data team runs it with (reporting date, search
texts, scope) and calls the operators. Every job takes ``(spark, root)``,
where ``root`` is the folder holding one Parquet dataset per table, and
returns a lazy DataFrame; jobs with side effects (writing tables, exports,
streams) perform them and return a DataFrame describing or reading back
what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, orders, relations, sales, search
from tillroll.operators.export import export_report_html, store_in_order
from tillroll.session import scratch_path
from tillroll.sources.tables import read_changes, read_tables

# The reporting date of the scheduled reports: a leap day, so that the
# trailing year exercises the calendar-month rule (it starts on 2023-02-28).
REPORT_DATE = dt.date(2024, 2, 29)
# The date new orders get when the change does not carry one.
TODAY = dt.date(2025, 1, 1)


def exported(
    spark: SparkSession,
    report: DataFrame,
    title: str,
    order: list[Column],
    export_dir: str | None,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """The report, stored once in its order and exported as titled HTML pages.

    The rows are under ``export_dir/rows``; the pages under ``export_dir/html`` and
    the returned rows are read from there. ``labels`` names the columns to show, with
    their headings; without it all are shown under their own names. Without
    ``export_dir`` a new folder under the checkpoint folder is used.
    """
    export_dir = export_dir or scratch_path(spark, "reports")
    labels = labels or {name: name for name in report.columns}
    stored = store_in_order(report, order, f"{export_dir}/rows")
    export_report_html(spark, stored, title, list(labels), list(labels.values()), f"{export_dir}/html")
    return stored.orderBy("_part", "_line").select(*report.columns)


def _by_pieces(name: str, key: str) -> list[Column]:
    return [F.desc("total_quantity"), F.asc_nulls_last(name), F.asc_nulls_first(key)]


def sales_by_product_last_year_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = sales.sales_by_product_last_year(read_tables(spark, root), REPORT_DATE)
    title = f"Sales by product, twelve months to {REPORT_DATE.isoformat()}"
    return exported(spark, report, title, _by_pieces("product_name", "product_id"), export_dir)


def sales_by_product_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = sales.sales_by_product(read_tables(spark, root))
    return exported(spark, report, "Sales by product", _by_pieces("product_name", "product_id"), export_dir)


def sales_by_category_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = sales.sales_by_category(read_tables(spark, root))
    return exported(spark, report, "Sales by category", _by_pieces("group_name", "category_id"), export_dir)


def sales_by_category_last_year_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = sales.sales_by_category_last_year(read_tables(spark, root), REPORT_DATE)
    title = f"Sales by category, twelve months to {REPORT_DATE.isoformat()}"
    return exported(spark, report, title, _by_pieces("group_name", "category_id"), export_dir)


def product_purchase_stats_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = sales.product_purchase_stats(read_tables(spark, root))
    title = "Purchases per product"
    return exported(spark, report, title, _by_pieces("product_name", "product_id"), export_dir)


def sales_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_store(read_tables(spark, root))


def sales_by_store_last_year_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_store_last_year(read_tables(spark, root), REPORT_DATE)


def monthly_sales_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_sales_by_store(read_tables(spark, root))


def sales_by_shipper_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_shipper(read_tables(spark, root))


def dormant_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.dormant_customers(read_tables(spark, root), REPORT_DATE)


def basket_size_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.basket_size_by_store(read_tables(spark, root))


def customer_purchase_history_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_purchase_history(read_tables(spark, root))


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_totals(read_tables(spark, root))


def top_products_last_year_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_last_year(read_tables(spark, root), REPORT_DATE, k=10)


# The scope and search texts the browsers are scheduled with.
MANAGER_STORE_ID = 1
SURNAME_SEARCH = "ова"
ORDER_NUMBER_SEARCH = " 4 "
PRODUCT_SEARCH = " мол "
CATEGORY_SEARCH = "ПРОДУКТЫ"
PHONE_SEARCH = "555-0"
SHIPPER_SEARCH = "o'h"
STORAGE_SEARCH = "лесная"
STORE_SEARCH = "r_v"
SHIPPER_NAME = "ООО «Северный обоз»"
BROWSER_LIMIT = 10


def category_value_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = catalog.category_value(read_tables(spark, root))
    order = [F.desc("total_price"), F.asc_nulls_last("category_name"), F.asc("category_id")]
    return exported(spark, report, "Catalogue value per category", order, export_dir)


def products_by_price_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = catalog.products_by_price(read_tables(spark, root))
    order = [F.asc_nulls_last("price"), F.asc_nulls_last("product_name"), F.asc("product_id")]
    return exported(spark, report, "Products by price", order, export_dir)


def products_ordered_last_year_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = catalog.products_ordered_last_year(read_tables(spark, root), REPORT_DATE)
    title = f"Products sold in the twelve months to {REPORT_DATE.isoformat()}"
    order = [F.asc_nulls_last("product_name"), F.asc("product_id")]
    return exported(spark, report, title, order, export_dir)


def orders_report_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = catalog.orders_report(read_tables(spark, root))
    return exported(spark, report, "Orders", [F.asc("order_id")], export_dir)


def products_resolved_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.products_resolved(read_tables(spark, root))


def orders_resolved_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.orders_resolved(read_tables(spark, root))


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.order_lines(read_tables(spark, root))


def category_products_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.category_products(read_tables(spark, root))


def shipper_products_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.shipper_products(read_tables(spark, root))


def storage_products_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.storage_products(read_tables(spark, root))


def store_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.store_orders(read_tables(spark, root))


def order_customer_phone_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.order_customer_phone(read_tables(spark, root))


def product_picker_job(spark: SparkSession, root: str) -> DataFrame:
    return search.product_picker(read_tables(spark, root), "")


def product_key_choices_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.product_key_choices(read_tables(spark, root))


def lookup_products_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    keys = read_changes(spark, root, "product_changes").select("product_id")
    return relations.lookup_by_key(read_tables(spark, root).products, "product_id", keys)


def browse_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return relations.browse_table(read_tables(spark, root), "customers")


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_products(read_tables(spark, root), PRODUCT_SEARCH)


def search_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_categories(read_tables(spark, root), CATEGORY_SEARCH)


def search_customers_by_phone_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_customers_by_phone(read_tables(spark, root), PHONE_SEARCH)


def search_shippers_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_shippers(read_tables(spark, root), SHIPPER_SEARCH)


def search_storages_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_storages(read_tables(spark, root), STORAGE_SEARCH)


def search_stores_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_stores(read_tables(spark, root), STORE_SEARCH)


def products_by_shipper_name_job(spark: SparkSession, root: str) -> DataFrame:
    return search.products_by_shipper_name(read_tables(spark, root), SHIPPER_NAME)


def search_orders_by_surname_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_orders_by_surname(read_tables(spark, root), SURNAME_SEARCH)


def search_orders_by_number_job(spark: SparkSession, root: str) -> DataFrame:
    return search.search_orders_by_number(read_tables(spark, root), ORDER_NUMBER_SEARCH)


def orders_scope_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_scope(read_tables(spark, root), store_id=MANAGER_STORE_ID).orderBy("order_id")


def latest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.latest_orders(read_tables(spark, root).shop_orders, BROWSER_LIMIT)


def orders_view_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = orders.orders_view(read_tables(spark, root), k=BROWSER_LIMIT)
    return exported(spark, report, "Latest orders", list(orders.newest_first()), export_dir)


def manager_orders_view_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    report = orders.orders_view(
        read_tables(spark, root), store_id=MANAGER_STORE_ID, text=SURNAME_SEARCH, k=BROWSER_LIMIT
    )
    title = f"Latest orders of store {MANAGER_STORE_ID}"
    return exported(spark, report, title, list(orders.newest_first()), export_dir)


def orders_count_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_count(read_tables(spark, root), k=BROWSER_LIMIT)


def next_order_id_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.next_order_id(read_tables(spark, root))
