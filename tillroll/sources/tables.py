"""Reading the retail tables (one Parquet dataset per table) with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import ALL_TABLES, RETAIL_TABLES
from tillroll.session import size_shuffles
from tillroll.sources.paths import stored_bytes


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def scan_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared columns, in declared order.

    The stored schema (taken from the Parquet footers) must carry every declared
    column with the declared type; extra stored columns are ignored. Only the
    selected columns reach the scan, so later projections still prune. The session's
    shuffles are sized for the table (``tillroll.session.size_shuffles``).
    """
    declared = schema or ALL_TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    size_shuffles(spark, stored_bytes(spark, table_path(root, name)))
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class RetailTables:
    """The eight database tables as one immutable bundle.

    Maintenance operators return a new bundle; nothing is written until a sink
    persists the tables that changed.
    """

    categories: DataFrame
    shippers: DataFrame
    storages: DataFrame
    stores: DataFrame
    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "RetailTables":
        return replace(self, **tables)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]


def read_tables(spark: SparkSession, root: str) -> RetailTables:
    """Read the eight retail tables stored under ``root``."""
    return RetailTables(**{name: scan_table(spark, root, name) for name in RETAIL_TABLES})


def read_changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one change set (product, directory, order or order-line changes)."""
    return scan_table(spark, root, name)
