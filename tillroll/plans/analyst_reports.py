"""The analyst's reports, published together under the titles and headings that readers know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, sales
from tillroll.operators.export import export_report_html, html_row, rounded_text, store_in_order
from tillroll.plans.jobs import REPORT_DATE
from tillroll.session import scratch_path
from tillroll.sources.tables import read_tables

# Title, folder, report, its order, and the heading of each column shown.
REPORTS = [
    (
        "Отчёт по заказам",
        "orders",
        catalog.orders_report,
        lambda: [F.asc("order_id")],
        {"order_id": "№ заказа", "order_date": "Дата", "surname": "Покупатель", "store_name": "Магазин"},
    ),
    (
        "Стоимость категорий",
        "category_value",
        catalog.category_value,
        lambda: [F.desc("total_price"), F.asc_nulls_last("category_name"), F.asc("category_id")],
        {"category_name": "Категория", "products_count": "Товаров", "total_price": "Общая стоимость", "average_price": "Средняя цена"},
    ),
    (
        "Товары по возрастанию цены",
        "products_by_price",
        catalog.products_by_price,
        lambda: [F.asc_nulls_last("price"), F.asc_nulls_last("product_name"), F.asc("product_id")],
        {"product_name": "Товар", "price": "Цена", "category_name": "Категория", "shipper_name": "Поставщик", "storage_address": "Склад"},
    ),
    (
        "Товары, заказанные в течение года",
        "products_ordered_last_year",
        lambda db: catalog.products_ordered_last_year(db, REPORT_DATE),
        lambda: [F.asc_nulls_last("product_name"), F.asc("product_id")],
        {"product_name": "Товар", "category_name": "Категория", "shipper_name": "Поставщик", "storage_address": "Склад"},
    ),
    (
        "Статистика по покупке продуктов",
        "product_purchase_stats",
        sales.product_purchase_stats,
        lambda: [F.desc("total_quantity"), F.asc_nulls_last("product_name"), F.asc("product_id")],
        {"product_name": "Товар", "total_quantity": "Куплено шт.", "orders_count": "Заказов", "total_amount": "Сумма"},
    ),
]


def publish_analyst_reports_job(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    """Write each report's rows and pages below ``export_dir`` and return all rows as HTML under their report's title."""
    db, out, published = read_tables(spark, root), export_dir or scratch_path(spark, "analyst_reports"), []
    for title, folder, report, order, labels in REPORTS:
        stored = store_in_order(report(db), order(), f"{out}/{folder}/rows")
        export_report_html(spark, stored, title, list(labels), list(labels.values()), f"{out}/{folder}/html", text=rounded_text)
        published.append(stored.select(F.lit(title).alias("report"), html_row(stored, list(labels), rounded_text).alias("row_html")))
    return reduce(DataFrame.unionAll, published)
