"""The job that ends a business day: save what clients sent, then report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.business_day import close_business_day
from tillroll.plans import jobs
from tillroll.session import scratch_path
from tillroll.sources.sinks import latest_run, publish_run, write_table
from tillroll.sources.tables import read_changes, read_tables, scan_table
from tillroll.schema import RETAIL_TABLES


def close_business_day_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the change sets under ``root``, run the sales reports, and return the refused changes with their reasons.

    The tables are those of the newest complete run below ``out``, or those
    under ``root`` before the first. The new ones and ``rejected`` become the next
    run, which readers see as a whole; the reports are stored beside them.
    """
    out = out or scratch_path(spark, "business_days")
    day = close_business_day(
        read_tables(spark, latest_run(spark, out) or root),
        *[read_changes(spark, root, name) for name in ("directory_changes", "product_changes", "order_changes", "order_item_changes")],
        jobs.TODAY,
    )
    run = publish_run(spark, {name: day.db.table(name) for name in RETAIL_TABLES} | {"rejected": day.rejected}, out)
    jobs.sales_by_product_job(spark, run, f"{run}/reports/sales_by_product")
    jobs.sales_by_category_job(spark, run, f"{run}/reports/sales_by_category")
    write_table(jobs.sales_by_store_job(spark, run), f"{run}/reports/sales_by_store")
    return scan_table(spark, run, "rejected", day.rejected.schema).orderBy("table_name", "seq")
