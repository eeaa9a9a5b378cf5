"""Report export: display text for every cell, escaped HTML rows, and titled HTML pages.

A report is sorted and stored once. The stored rows carry their range and their
place in it, and both the pages and what a job returns are read from them.
Pages of bounded size are rendered on the executors, one file each in a
single folder, named in report order. Nothing passes through the driver, and no
task ever holds more than one page at a time.
"""

from __future__ import annotations

import html

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StringType
from pyspark.sql.window import Window

from tillroll.functions.text import html_escape

# The text of the single cell of an empty report ("no data").
NO_DATA = "Нет данных"
DEFAULT_PAGE_SIZE = 1000


def cell_text(col: Column, dtype) -> Column:
    """A cell as display text: NULL is empty, dates ``yyyy-MM-dd``, numbers in plain digits."""
    if isinstance(dtype, DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, StringType):
        text = col
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def rounded_text(col: Column, dtype) -> Column:
    """Like ``cell_text``, with two decimals for amounts and averages, halves rounded away from zero."""
    if isinstance(dtype, (DecimalType, DoubleType)):
        return cell_text(F.round(col.cast("decimal(38,10)"), 2).cast("decimal(38,2)"), DecimalType(38, 2))
    return cell_text(col, dtype)


def format_cells(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Every column of ``rows`` as ``<name>_text``; ``key`` is also kept with its own value."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = [F.col(key)] if key else []
    cols += [cell_text(F.col(c), types[c]).alias(f"{c}_text") for c in rows.columns]
    return rows.select(*cols)


def html_row(rows: DataFrame, columns: list[str], text=cell_text) -> Column:
    """``<tr>`` with one escaped ``<td>`` per column, in the given order."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    cells = [F.concat(F.lit("<td>"), html_escape(text(F.col(c), types[c])), F.lit("</td>")) for c in columns]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def _page_head(title: str, labels: list[str]) -> str:
    head = "".join(f"<th>{html.escape(label)}</th>" for label in labels)
    return (
        "<!DOCTYPE html>\n<html><head><meta charset=\"utf-8\"><title>"
        f"{html.escape(title)}</title></head><body>\n<h1>{html.escape(title)}</h1>\n"
        f"<table>\n<tr>{head}</tr>\n"
    )


PAGE_TAIL = "</table>\n</body></html>\n"


def store_in_order(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """Store ``rows`` sorted under ``path`` and return them read back, with ``_part`` and ``_line``: their range and place in it.

    ``order`` is the report order and must end with a unique key.
    """
    line = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_part"), line.alias("_line"))
    placed.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def html_pages(
    spark: SparkSession, stored: DataFrame, title: str, columns: list[str], labels: list[str], page_size: int = DEFAULT_PAGE_SIZE, text=cell_text
) -> DataFrame:
    """Rows that ``store_in_order`` gave as titled HTML pages, one row each, in report order.

    The rows are dealt out by page before they are rendered, so those of a page are together
    and finished pages go through no shuffle.
    """
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per stored range: a size bound known before the join.
    placed = stored.join(F.broadcast(offsets), "_part").select(*columns, (F.col("_offset") + F.col("_line")).alias("_at"))
    placed = placed.withColumn("_page", F.floor(F.col("_at") / page_size))
    # An empty report has one row without a place, shown as "no data".
    empty = spark.range(1).where(stored.agg(F.count(F.lit(1))).scalar() == 0).select(F.lit(0).cast("bigint").alias("_page"))
    no_data = f'<tr><td colspan="{len(columns)}">{html.escape(NO_DATA)}</td></tr>'
    shown = F.when(F.col("_at").isNull(), F.lit(no_data)).otherwise(html_row(stored, columns, text)).alias("_html")
    rows = placed.unionByName(empty, allowMissingColumns=True).repartitionByRange("_page")
    pages = rows.groupBy("_page").agg(F.array_sort(F.collect_list(F.struct("_at", shown))).alias("_rows")).sortWithinPartitions("_page")
    body = F.array_join(F.transform("_rows", lambda r: r["_html"]), "\n")
    return pages.select(F.concat(F.lit(_page_head(title, labels)), body, F.lit("\n" + PAGE_TAIL)).alias("value"))


def export_report_html(
    spark: SparkSession,
    stored: DataFrame,
    title: str,
    columns: list[str],
    labels: list[str],
    path: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    text=cell_text,
) -> None:
    """Write rows that ``store_in_order`` gave as titled HTML pages under ``path``, one file each; file names follow the report.

    An empty report still gives one page, with one "no data" cell spanning all columns.
    """
    pages = html_pages(spark, stored, title, columns, labels, page_size, text)
    pages.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)
