"""Importing the retail tables from the chain's relational database into the lake.

Each table is read in parallel by key ranges: the key bounds come from one
aggregate query pushed to the database, then ``num_partitions`` range queries
run on as many executors. Columns are taken by position, as the shop clients
address them, and renamed and cast to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import RETAIL_TABLES
from tillroll.sources.sinks import write_table

# Table names in the shop database, where they differ from ours: orders are
# "orders", and order lines live in a table called "orders compositions".
DATABASE_TABLES = {
    "shop_orders": "orders",
    "order_items": '"orders compositions"',
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def jdbc_source(
    spark: SparkSession,
    url: str,
    name: str,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one retail table from the database, split into key ranges, with the declared schema."""
    props = dict(properties or {})
    table = DATABASE_TABLES.get(name, name)
    declared = RETAIL_TABLES[name]
    first = spark.read.jdbc(url, table, properties=props).columns[0]
    lo, hi = key_bounds(spark, url, table, first, props)
    raw = spark.read.jdbc(
        url,
        table,
        column=first,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
    renamed = raw.toDF(*declared.fieldNames()[: len(raw.columns)])
    return renamed.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])


def import_from_database(
    spark: SparkSession,
    url: str,
    out: str,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> dict[str, str]:
    """Copy the eight tables into ``out/<name>.parquet``; returns the written paths."""
    written = {}
    for name in RETAIL_TABLES:
        df = jdbc_source(spark, url, name, num_partitions, properties)
        written[name] = write_table(df, f"{out}/{name}.parquet")
    return written
