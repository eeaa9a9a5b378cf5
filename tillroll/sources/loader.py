"""Loading raw extracts into the lake: declared schemas, one copy per row, quarantine of bad keys.

Per table, rows are grouped on all columns (one shuffle, with map-side
combining of repeated deliveries), keys carried by two different rows are
found with a partially aggregated count per key, and the tagged rows are
checkpointed once so that the clean table, the quarantine and the counts are
all written from the same, already computed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import left_join_on_key
from tillroll.schema import KEYS, RETAIL_TABLES
from tillroll.sources.sinks import write_table
from tillroll.sources.tables import SchemaMismatch, check_schema, table_path


def read_strict(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table whose stored columns must be exactly the declared ones, with the declared types."""
    declared = RETAIL_TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    extra = sorted(set(df.columns) - set(declared.fieldNames()))
    if extra:
        raise SchemaMismatch(f"{name}: unexpected columns {', '.join(extra)}")
    return df.select(*declared.fieldNames())


def tag_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct row with ``_copies`` and ``_status`` (NULL, 'null key' or 'conflicting key')."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conflicts = (
        distinct.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select(key, F.lit(True).alias("_conflict"))
    )
    return left_join_on_key(distinct, conflicts, key).select(
        *df.columns,
        "_copies",
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col("_conflict"), F.lit("conflicting key"))
        .alias("_status"),
    )


def load_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """Load one table into ``out/clean/<name>`` and ``out/quarantine/<name>``; return its counts (one row)."""
    df = read_strict(spark, root, name)
    tagged = tag_rows(df, KEYS[name]).checkpoint(eager=True)
    write_table(tagged.where(F.col("_status").isNull()).select(*df.columns), f"{out}/clean/{name}")
    write_table(
        tagged.where(F.col("_status").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_status").alias("reason"), *df.columns
        ),
        f"{out}/quarantine/{name}",
    )
    return tagged.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.when(F.col("_status").isNull(), F.lit(1))).cast("bigint").alias("rows_written"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicates_dropped"),
        F.count(F.when(F.col("_status").isNotNull(), F.lit(1))).cast("bigint").alias("quarantined"),
    )


def load_retail_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the eight tables under ``root`` into the lake folder ``out``; one row of counts per table."""
    stats = [load_table(spark, root, name, out) for name in RETAIL_TABLES]
    return reduce(DataFrame.unionByName, stats).orderBy("table_name")
