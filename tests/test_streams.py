"""Streaming jobs, run in two sittings over a table split into arriving files.

The first run sees only the first files; the second run, with the same state
folder, sees the rest. A third run with nothing new must change nothing. The
result must equal what a single batch computation over all rows gives.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_root, duck, duck_rows, norm
from replay import product_fields, replay
from test_plans import plan_text
from tillroll.operators import browse_sql
from tillroll.operators.changes import apply_product_changes
from tillroll.schema import ORDER_ITEMS, PRODUCT_CHANGES, PRODUCTS, SHOP_ORDERS
from tillroll.sources.tables import read_tables
from tillroll.streaming import jobs
from tillroll.streaming.state import BatchLog, VersionedTable, run_continuously, stream_table

PARTS = 4


@pytest.fixture(scope="module")
def small_root():
    return data_root("sf0.001")


def _split(root: str, name: str, parts: int = PARTS) -> list:
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _deliver(folder: str, name: str, pieces: list, start: int) -> None:
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, piece in enumerate(pieces, start):
        pq.write_table(piece, os.path.join(target, f"part-{i:03d}.parquet"))


def _run_in_sittings(spark, small_root, name, schema, run):
    """Deliver half the files, run, deliver the rest, run twice; return the last two results."""
    pieces = _split(small_root, name)
    folder = tempfile.mkdtemp(prefix="tillroll-stream-src-")
    state = tempfile.mkdtemp(prefix="tillroll-stream-state-")
    _deliver(folder, name, pieces[: PARTS // 2], 0)
    run(stream_table(spark, folder, name, schema, max_files_per_trigger=1), state).collect()
    _deliver(folder, name, pieces[PARTS // 2 :], PARTS // 2)
    after = [norm_rows(run(stream_table(spark, folder, name, schema, max_files_per_trigger=1), state))]
    after.append(norm_rows(run(stream_table(spark, folder, name, schema, max_files_per_trigger=1), state)))
    return after


def norm_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_ingest_keeps_each_line_once_across_restarts(spark, small_root):
    results = _run_in_sittings(
        spark, small_root, "order_items", ORDER_ITEMS, lambda s, state: jobs.ingest_order_items(spark, s, state)
    )
    want = sorted(
        duck_rows(duck(small_root), "SELECT DISTINCT * FROM order_items"), key=lambda r: tuple(str(v) for v in r)
    )
    assert results[0] == want
    assert results[1] == want


def test_sales_totals_count_each_line_once_across_restarts(spark, small_root):
    products = read_tables(spark, small_root).products
    results = _run_in_sittings(
        spark,
        small_root,
        "order_items",
        ORDER_ITEMS,
        lambda s, state: jobs.sales_by_product_stream(spark, s, products, state),
    )
    want = duck_rows(
        duck(small_root),
        """
        WITH l AS (SELECT DISTINCT * FROM order_items)
        SELECT l.product_id, COUNT(*), CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT),
               COUNT(DISTINCT l.order_id),
               CAST(COALESCE(SUM(l.quantity * p.price), 0) AS DECIMAL(38,2))
        FROM l JOIN products p ON p.product_id = l.product_id
        GROUP BY l.product_id
        """,
    )
    want = sorted(want, key=lambda r: tuple(str(v) for v in r))
    assert results[0] == want
    assert results[1] == want


def test_sales_totals_of_lines_with_missing_or_unlisted_keys(spark):
    # Made-up lines: (item, quantity, product, order); the second file brings copies of lines of the first.
    first = [(1, 2, 1, 10), (1, 2, 1, 10), (2, None, 1, None), (3, 5, 2, 10), (4, 1, None, 10), (5, 1, 1, 3_000_000)]
    second = [(1, 2, 1, 10), (5, 1, 1, 3_000_000), (6, 1, 1, 10), (7, 3, 2, 10), (8, 1, 9, 11), (9, 4, 1, 12)]
    kinds = pa.schema([("item_id", pa.int64()), ("quantity", pa.int32()), ("product_id", pa.int64()), ("order_id", pa.int64())])
    pieces = [pa.Table.from_pylist([dict(zip(kinds.names, line)) for line in lines], kinds) for lines in (first, second)]
    folder, state = tempfile.mkdtemp(prefix="tillroll-stream-src-"), tempfile.mkdtemp(prefix="tillroll-stream-state-")
    listed = [(1, "Milk", Decimal("1.50"), 1, 1, 1), (2, "Tea", None, 1, 1, 1)]
    results = []
    for i, piece in enumerate(pieces):
        _deliver(folder, "order_items", [piece], i)
        # Product 2 is listed only when the second file arrives.
        products = spark.createDataFrame(listed[: i + 1], PRODUCTS)
        results.append(norm_rows(jobs.sales_by_product_stream(spark, stream_table(spark, folder, "order_items", ORDER_ITEMS), products, state)))
    assert results[0] == [(1, 3, 3, 2, Decimal("4.50"))]
    assert results[1] == [(1, 5, 8, 3, Decimal("12.00")), (2, 1, 3, 1, Decimal("0.00"))]


def test_new_lines_are_shuffled_once(spark):
    log = BatchLog(spark, os.path.join(tempfile.mkdtemp(prefix="tillroll-log-"), "lines"), jobs.LINE_LOG, partition_by=("bucket",))
    batch = spark.createDataFrame([(1, 2, 3, 4), (5, None, None, 6)], ORDER_ITEMS)
    log.write(jobs.new_lines(batch, 0, log), 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.new_lines(batch, 1, log), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The batch and the log, each dealt out once.
    assert plan.count("Exchange hashpartitioning") == 2


def test_latest_orders_survive_restarts(spark, small_root):
    results = _run_in_sittings(
        spark, small_root, "shop_orders", SHOP_ORDERS, lambda s, state: jobs.latest_orders_stream(spark, s, state)
    )
    want = sorted(duck_rows(duck(small_root), browse_sql.LATEST_ORDERS_SQL), key=lambda r: tuple(str(v) for v in r))
    assert results[0] == want
    assert results[1] == want


def test_product_changes_apply_once_across_restarts(spark, small_root):
    db = read_tables(spark, small_root)
    results = _run_in_sittings(
        spark,
        small_root,
        "product_changes",
        PRODUCT_CHANGES,
        lambda s, state: jobs.apply_product_changes_stream(spark, s, db.products, db.order_items, state),
    )
    con = duck(small_root)
    cur = con.execute("SELECT * FROM products")
    products = {r[0]: tuple(norm(v) for v in r[1:]) for r in cur.fetchall()}
    used = {r[0] for r in con.execute("SELECT DISTINCT product_id FROM order_items").fetchall()}
    cur = con.execute("SELECT * FROM product_changes")
    names = [d[0] for d in cur.description]
    changes = [dict(zip(names, (norm(v) for v in r))) for r in cur.fetchall()]
    for ch in changes:
        ch["key"] = ch["product_id"]
    want = replay(products, changes, product_fields, used)
    want_rows = sorted(((k, *v) for k, v in want.items()), key=lambda r: tuple(str(v) for v in r))
    assert results[0] == want_rows
    assert results[1] == want_rows
    assert all(isinstance(r[2], (Decimal, type(None))) for r in results[0])


@pytest.mark.parametrize("per_batch", [1, 64])
def test_product_changes_arriving_backwards_apply_in_the_order_made(spark, per_batch):
    root = data_root("odd")
    db, table = read_tables(spark, root), pq.read_table(os.path.join(root, "product_changes.parquet"))
    table = table.sort_by([("seq", "descending")])
    step = -(-table.num_rows // 3)
    folder, state = tempfile.mkdtemp(prefix="tillroll-stream-src-"), tempfile.mkdtemp(prefix="tillroll-stream-state-")
    stream = lambda: stream_table(spark, folder, "product_changes", PRODUCT_CHANGES, per_batch)
    _deliver(folder, "product_changes", [table.slice(0, step)], 0)
    jobs.apply_product_changes_stream(spark, stream(), db.products, db.order_items, state)
    _deliver(folder, "product_changes", [table.slice(step, step), table.slice(2 * step)], 1)
    got = jobs.apply_product_changes_stream(spark, stream(), db.products.limit(0), db.order_items, state)
    changes = spark.read.parquet(os.path.join(root, "product_changes.parquet"))
    want = apply_product_changes(db.products, db.order_items, changes).table
    assert norm_rows(got) == norm_rows(want)
    assert jobs.applied_product_changes(spark, state).count() == changes.select("seq").distinct().count()


def test_product_changes_in_order_are_applied_once_only(spark, monkeypatch):
    root = data_root("odd")
    db, table = read_tables(spark, root), pq.read_table(os.path.join(root, "product_changes.parquet")).sort_by("seq")
    folder, state = tempfile.mkdtemp(prefix="tillroll-stream-src-"), tempfile.mkdtemp(prefix="tillroll-stream-state-")
    step, sizes = -(-table.num_rows // 3), []

    def counted(products, order_items, changes, key_floor=None):
        sizes.append(changes.count())
        return apply_product_changes(products, order_items, changes, key_floor)

    monkeypatch.setattr(jobs, "apply_product_changes", counted)
    # The last file brings changes that are known already.
    _deliver(folder, "product_changes", [table.slice(i * step, step) for i in range(3)] + [table.slice(0, 9)], 0)
    got = jobs.apply_product_changes_stream(spark, stream_table(spark, folder, "product_changes", PRODUCT_CHANGES, 1), db.products, db.order_items, state)
    changes = spark.read.parquet(os.path.join(root, "product_changes.parquet"))
    assert norm_rows(got) == norm_rows(apply_product_changes(db.products, db.order_items, changes).table)
    assert sum(sizes) == changes.select("seq").distinct().count() == jobs.applied_product_changes(spark, state).count()


def test_a_half_finished_batch_is_written_again_and_counts_once(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="tillroll-log-"), "lines")
    log = BatchLog(spark, base, ORDER_ITEMS)
    batch = spark.createDataFrame([(1, 2, 3, 4), (5, None, None, 6)], ORDER_ITEMS)
    # The job died after its files were in place and before the commit marker.
    batch.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/batch=0/attempt=0")
    assert log.all() is None
    log.write(batch, 0)
    assert log.all().count() == 2


def test_the_newest_version_counts_even_if_empty(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="tillroll-versions-"), ORDER_ITEMS)
    table.write(spark.createDataFrame([(1, 2, 3, 4)], ORDER_ITEMS), 0)
    table.write(spark.createDataFrame([], ORDER_ITEMS), 1)
    assert table.latest().count() == 0
    assert table.latest(before=1).count() == 1


def test_a_replayed_batch_writes_its_rows_once(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="tillroll-log-"), "lines")
    log = BatchLog(spark, base, ORDER_ITEMS)
    batch = spark.createDataFrame([(1, 2, 3, 4), (5, None, None, 6)], ORDER_ITEMS)
    log.write(batch, 0)
    log.write(batch, 0)
    log.write(batch.limit(1), 1)
    assert log.all().count() == 3
    assert log.before(1).count() == 2


def test_a_log_of_empty_batches_reads_as_empty(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="tillroll-log-"), "lines")
    log = BatchLog(spark, base, ORDER_ITEMS)
    log.write(spark.createDataFrame([], ORDER_ITEMS), 0)
    assert log.all().count() == 0
    assert log.before(1).count() == 0


def test_a_continuous_run_picks_up_files_as_they_arrive(spark, small_root):
    pieces = _split(small_root, "order_items")
    folder = tempfile.mkdtemp(prefix="tillroll-stream-src-")
    state = tempfile.mkdtemp(prefix="tillroll-stream-state-")
    lines = BatchLog(spark, f"{state}/lines", jobs.LINE_LOG, partition_by=("bucket",))

    def on_batch(batch, batch_id):
        lines.write(jobs.new_lines(batch, batch_id, lines), batch_id)

    _deliver(folder, "order_items", pieces[:1], 0)
    stream = stream_table(spark, folder, "order_items", ORDER_ITEMS, max_files_per_trigger=1)
    query = run_continuously(stream, on_batch, f"{state}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        _deliver(folder, "order_items", pieces[1:], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    want = duck(small_root).execute("SELECT COUNT(DISTINCT item_id) FROM order_items").fetchall()[0][0]
    assert lines.all().count() == want
