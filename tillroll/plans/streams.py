"""Scheduled streaming jobs: each watches a table folder and keeps its result current.

``state_dir`` holds the query checkpoint and the state tables; running a job
again with the same folder resumes where it stopped. Without one, a fresh
folder under the cluster's checkpoint root is used. Each micro-batch takes at
most ``FILES_PER_BATCH`` new files, so a backlog is worked off in bounded
batches rather than one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import DIRECTORY_CHANGES, ORDER_ITEMS, PRODUCT_CHANGES, SHOP_ORDERS
from tillroll.session import scratch_path
from tillroll.sources.tables import read_tables
from tillroll.streaming import jobs
from tillroll.streaming.state import stream_table

FILES_PER_BATCH = 64


def stream_ingest_order_items_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    stream = stream_table(spark, root, "order_items", ORDER_ITEMS, FILES_PER_BATCH)
    return jobs.ingest_order_items(spark, stream, state_dir or scratch_path(spark, "stream_ingest_order_items"))


def stream_sales_by_product_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    db = read_tables(spark, root)
    stream = stream_table(spark, root, "order_items", ORDER_ITEMS, FILES_PER_BATCH)
    return jobs.sales_by_product_stream(
        spark, stream, db.products, state_dir or scratch_path(spark, "stream_sales_by_product")
    )


def stream_latest_orders_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    stream = stream_table(spark, root, "shop_orders", SHOP_ORDERS, FILES_PER_BATCH)
    return jobs.latest_orders_stream(spark, stream, state_dir or scratch_path(spark, "stream_latest_orders"), k=10)


def stream_apply_product_changes_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    db = read_tables(spark, root)
    stream = stream_table(spark, root, "product_changes", PRODUCT_CHANGES, FILES_PER_BATCH)
    return jobs.apply_product_changes_stream(
        spark, stream, db.products, db.order_items, state_dir or scratch_path(spark, "stream_apply_product_changes")
    )


def stream_apply_directory_changes_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    stream = stream_table(spark, root, "directory_changes", DIRECTORY_CHANGES, FILES_PER_BATCH)
    return jobs.apply_directory_changes_stream(
        spark, stream, read_tables(spark, root), state_dir or scratch_path(spark, "stream_apply_directory_changes")
    )
