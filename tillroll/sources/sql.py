"""Running SQL text with positional bound values against the retail tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import RetailTables


def register_tables(db: RetailTables, prefix: str = "") -> None:
    """Expose every table of ``db`` as a temporary view named ``prefix + table name``."""
    for name in db.names():
        db.table(name).createOrReplaceTempView(f"{prefix}{name}")


def sql_query(spark: SparkSession, db: RetailTables, sql: str, params: list[Any] | None = None) -> DataFrame:
    """Run ``sql`` with ``?`` placeholders bound to ``params`` in order.

    Values are bound, never pasted into the text, so quotes in them need no
    escaping and cannot change the statement. Errors in the statement raise
    at analysis, before anything runs.
    """
    register_tables(db)
    return spark.sql(sql, args=list(params or []))
