"""Small hand-built rows, odd ones included, for the shared rules."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.functions.text import (
    contains_text,
    html_escape,
    is_blank,
    parse_id,
    parse_price,
    search_pattern,
)
from tillroll.functions.dates import in_trailing_year
from tillroll.operators.changes import apply_in_order
from tillroll.operators.export import export_report_html, format_cells, store_in_order
from tillroll.operators.positions import ordered_positions
from tillroll.operators.relations import project_labeled
from tillroll.operators.keys import rank_by
from tillroll.schema import CATEGORIES
from tillroll.sources.loader import load_table
from tillroll.sources.tables import SchemaMismatch


def test_search_pattern_rules():
    assert search_pattern(" мол ") == "%мол%"
    assert search_pattern("r_v") == "%r_v%"
    assert search_pattern("50\\%") == "%50\\%%"
    assert search_pattern("a\\b") == "%ab%"
    assert search_pattern("a\\\\b") == "%a\\\\b%"
    assert search_pattern("end\\") == "%end\\\\%"
    assert search_pattern("") is None
    assert search_pattern(" \t ") is None


def test_contains_text_wildcards_case_and_nulls(spark):
    names = ["Молоко", "МОЛОКО 3,2%", None, "50% off", "5x0", "a\\b", "Riverside", "rv"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id INT, name STRING")

    def hits(text, keep_null=False):
        rows = df.where(contains_text(F.col("name"), text, empty_matches_null=keep_null)).collect()
        return sorted(r.id for r in rows)

    assert hits("мол") == [0, 1]
    assert hits("r_v") == [6]
    assert hits("5%0") == [3, 4]
    assert hits("50\\%") == [3]
    assert hits("a\\\\b") == [5]
    assert hits("") == [0, 1, 3, 4, 5, 6, 7]
    assert hits("", keep_null=True) == list(range(8))


def test_blank_means_python_whitespace(spark):
    values = [None, "", " ", "\t", "\u00a0", "\u3000 ", "\x1c", "x", " x ", "\u200b"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v STRING")
    got = {r.id: r.b for r in df.select("id", is_blank(F.col("v")).alias("b")).collect()}
    want = {i: v is None or v.strip() == "" for i, v in enumerate(values)}
    assert got == want


def test_parse_price_and_id(spark):
    prices = ["12.5", " 12.50 ", "-0.5", "12,5", "12.3.4", "NaN", "", "12345678901", "1.234", None, "1234567890.99"]
    df = spark.createDataFrame([(p,) for p in prices], "p STRING")
    got = [r.v for r in df.select(parse_price(F.col("p")).alias("v")).collect()]
    assert got == [
        Decimal("12.50"), Decimal("12.50"), Decimal("-0.50"), None, None, None, None, None, None, None,
        Decimal("1234567890.99"),
    ]
    ids = ["5", " 05 ", "-1", "9223372036854775807", "9223372036854775808", "abc", "", None, "٣"]
    df = spark.createDataFrame([(i,) for i in ids], "i STRING")
    got = [r.v for r in df.select(parse_id(F.col("i")).alias("v")).collect()]
    assert got == [5, 5, None, 9223372036854775807, None, None, None, None, None]


def test_trailing_year_is_twelve_calendar_months(spark):
    days = [dt.date(2023, 2, 27), dt.date(2023, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    got = [r.k for r in df.select(in_trailing_year(F.col("d"), dt.date(2024, 2, 29)).alias("k")).collect()]
    assert got == [False, True, True, False, None]


def test_rank_by_sparse_and_negative_seq(spark):
    seqs = [5, 1_000_000_007, 3, 2**40, -7, 4]
    df = spark.createDataFrame([(s,) for s in seqs], "seq BIGINT")
    got = {r.seq: r.rank for r in rank_by(df, "seq", "rank").collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_html_escape_order(spark):
    df = spark.createDataFrame([("<a href='x'>&\"",)], "s STRING")
    assert df.select(html_escape(F.col("s"))).first()[0] == "&lt;a href=&#x27;x&#x27;&gt;&amp;&quot;"


def test_ordered_positions_and_pages(spark):
    rows = [(i, f"name {i % 3}", i * 10) for i in range(7)]
    df = spark.createDataFrame(rows, "k BIGINT, name STRING, v BIGINT").repartition(3)
    pos = {r.k: r._pos for r in ordered_positions(df, [F.desc("v"), F.asc("k")]).collect()}
    assert pos == {k: 6 - k for k in range(7)}

    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-pages-"), "report")
    stored = store_in_order(df, [F.desc("v"), F.asc("k")], f"{out}/rows")
    export_report_html(spark, stored, "Отчёт <1>", ["name", "v"], ["Имя", "V&V"], f"{out}/html", page_size=3)
    docs = [open(page, encoding="utf-8").read() for page in sorted(glob.glob(f"{out}/html/*.txt"))]
    assert len(docs) == 3
    assert "<title>Отчёт &lt;1&gt;</title>" in docs[0] and "<th>V&amp;V</th>" in docs[0]
    assert docs[0].index("<td>60</td>") < docs[0].index("<td>50</td>") < docs[0].index("<td>40</td>")
    assert "<td>0</td>" in docs[2]


def test_empty_report_gives_one_no_data_page(spark):
    df = spark.createDataFrame([], "k BIGINT, name STRING")
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-pages-"), "report")
    stored = store_in_order(df, [F.asc("k")], f"{out}/rows")
    export_report_html(spark, stored, "Пусто", ["k", "name"], ["K", "Name"], f"{out}/html")
    pages = spark.read.text(f"{out}/html", wholetext=True).collect()
    assert len(pages) == 1
    assert '<td colspan="2">Нет данных</td>' in pages[0].value


def test_apply_in_order_small_story(spark):
    # Made-up rows: key 1 exists and is referenced, key 2 exists and is free.
    current = spark.createDataFrame([(1, "a"), (2, "b")], CATEGORIES)
    changes = spark.createDataFrame(
        [
            (1, "update", 3, None, "early"),  # key 3 does not exist yet
            (2, "insert", None, None, "c"),  # becomes key 3
            (3, "update", 3, None, "c2"),
            (4, "delete", 1, None, None),  # blocked
            (5, "delete", 2, None, None),
            (6, "update", 2, None, "late"),  # already deleted
            (7, "insert", None, "blank label", "  "),
            (8, "delete", 3, None, None),
            (9, "delete", 3, None, None),
        ],
        "seq BIGINT, op STRING, category_id BIGINT, reason STRING, category_name STRING",
    )
    blocking = spark.createDataFrame([(1,)], "k BIGINT")
    applied = apply_in_order(current, "category_id", changes, ["category_name"], blocking)
    assert sorted(tuple(r) for r in applied.table.collect()) == [(1, "a")]
    outcomes = {r.seq: (r.outcome, r.reason) for r in applied.outcomes.collect()}
    assert outcomes == {
        1: ("rejected", "absent"),
        2: ("inserted", None),
        3: ("updated", None),
        4: ("rejected", "blocked"),
        5: ("deleted", None),
        6: ("rejected", "absent"),
        7: ("rejected", "blank label"),
        8: ("deleted", None),
        9: ("rejected", "absent"),
    }


def test_loader_quarantines_and_fails_on_mismatch(spark):
    root = tempfile.mkdtemp(prefix="tillroll-raw-")
    # Made-up raw extract: a repeated delivery, a NULL key and a key with two versions.
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "x"), (3, "c"), (3, "C")]
    spark.createDataFrame(rows, CATEGORIES).coalesce(1).write.parquet(os.path.join(root, "categories.parquet"))
    stats = load_table(spark, root, "categories", os.path.join(root, "out")).first()
    assert (stats.rows_read, stats.rows_written, stats.duplicates_dropped, stats.quarantined) == (6, 2, 1, 3)

    bad = StructType([StructField("category_id", StringType()), StructField("category_name", StringType())])
    spark.createDataFrame([("1", "a")], bad).write.parquet(os.path.join(root, "shippers.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, root, "shippers", os.path.join(root, "out2"))
    assert LongType() == CATEGORIES["category_id"].dataType


def test_cell_text_for_every_kind_of_value(spark):
    # Made-up report row with a NULL, a negative number, a date, an amount and raw text.
    df = spark.createDataFrame(
        [(7, -3, dt.date(2024, 2, 29), Decimal("1234.50"), "  <b>'x'</b> "), (8, None, None, None, None)],
        "k BIGINT, n INT, d DATE, amount DECIMAL(38,2), s STRING",
    )
    got = [tuple(r) for r in format_cells(df, key="k").orderBy("k").collect()]
    assert got == [
        (7, "7", "-3", "2024-02-29", "1234.50", "  <b>'x'</b> "),
        (8, "8", "", "", "", ""),
    ]


def test_project_labeled_hides_and_renames(spark):
    df = spark.createDataFrame([(1, "Milk", Decimal("80.00"))], "product_id BIGINT, product_name STRING, price DECIMAL(12,2)")
    out = project_labeled(df, [("product_name", "Товар"), ("price", "Цена")])
    assert out.columns == ["Товар", "Цена"]
    assert tuple(out.first()) == ("Milk", Decimal("80.00"))
