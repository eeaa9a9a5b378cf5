"""Streaming jobs over arriving order lines, order headers and product changes.

Each job reads a table as a stream of Parquet files, handles every
micro-batch with ``foreachBatch`` against state kept as Parquet tables (see
``tillroll.streaming.state``), and returns the current result read back from
that state once everything available has been processed. Restarting a job
with the same ``state_dir`` resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.operators.changes import apply_product_changes
from tillroll.operators.directory import apply_directory_changes, directory_rows
from tillroll.operators.keys import largest_key
from tillroll.operators.orders import latest_orders
from tillroll.schema import AMOUNT, DIRECTORY_CHANGES, ORDER_ITEMS, PRODUCT_CHANGES, PRODUCTS, RETAIL_TABLES, SHOP_ORDERS
from tillroll.sources.tables import RetailTables
from tillroll.streaming.state import BatchLog, VersionedTable, run_to_end

# Width of the key buckets the line and pair logs are partitioned by. A batch
# of new lines touches few buckets, so checking it against earlier batches
# prunes the log to those buckets instead of reading all of it.
BUCKET_WIDTH = 1 << 20

LINE_COLUMNS = ORDER_ITEMS.fieldNames()
BUCKET = StructField("bucket", LongType())
LINE_LOG = StructType([*ORDER_ITEMS.fields, BUCKET])
PAIR_LOG = StructType([StructField("product_id", LongType()), StructField("order_id", LongType()), BUCKET])
OUTCOMES = StructType(
    [
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("product_id", LongType()),
        StructField("outcome", StringType()),
        StructField("reason", StringType()),
    ]
)
DIRECTORY_OUTCOMES = StructType(
    [
        StructField("seq", LongType()),
        StructField("target", StringType()),
        StructField("op", StringType()),
        StructField("row_key", LongType()),
        StructField("outcome", StringType()),
        StructField("reason", StringType()),
    ]
)
TOTALS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("line_count", LongType()),
        StructField("total_quantity", LongType()),
        StructField("orders_count", LongType()),
        StructField("total_amount", AMOUNT),
    ]
)


def _bucket(col: str) -> F.Column:
    return F.floor(F.col(col) / F.lit(BUCKET_WIDTH)).cast("bigint")


def in_buckets_of(log_rows: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """The logged rows between the lowest and the highest key bucket the batch touches.

    New lines carry recent, dense keys, so this is a short range of the log's
    partitions; the scan reads only those folders. ``batch_rows`` is read for
    it alone, so give rows as they are stored, not the outcome of a shuffle.
    """
    low, high = batch_rows.agg(F.min("bucket"), F.max("bucket")).first()
    # Rows without a key are in no bucket.
    return log_rows.where(F.col("bucket").between(low, high) | F.col("bucket").isNull())


def new_lines(batch: DataFrame, batch_id: int, lines: BatchLog) -> DataFrame:
    """Lines of the batch whose item id no earlier batch delivered, one row each.

    Copies are dropped by the same columns as the log is joined on, so one shuffle serves both.
    """
    keyed = batch.withColumn("bucket", _bucket("item_id"))
    fresh = keyed.dropDuplicates(["bucket", "item_id"])
    seen = lines.before(batch_id)
    if seen is not None:
        seen = in_buckets_of(seen.select("bucket", "item_id"), keyed)
        fresh = fresh.join(seen, ["bucket", "item_id"], "left_anti")
    return fresh.select(*LINE_COLUMNS, "bucket")


def ingest_order_items(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Append each delivered line once to ``state_dir/lines``; re-sent copies are dropped."""
    lines = BatchLog(spark, f"{state_dir}/lines", LINE_LOG, partition_by=("bucket",))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines.write(new_lines(batch, batch_id, lines), batch_id)

    run_to_end(stream, on_batch, f"{state_dir}/checkpoint")
    written = lines.all()
    if written is None:
        return spark.createDataFrame([], ORDER_ITEMS)
    return written.select(*LINE_COLUMNS)


def sales_by_product_stream(spark: SparkSession, stream: DataFrame, products: DataFrame, state_dir: str) -> DataFrame:
    """Running per-product totals over arriving lines; each line counts once however late its copy comes.

    Per batch: the new lines are logged; their distinct (product, order)
    pairs are checked against the pairs logged before, so ``orders_count``
    grows only by orders new to the product; the batch's sums are added to
    the previous version of the totals and a new version is published. The
    amount is the current list price times the pieces, joined at publication;
    that join also drops the sums of ids that name no product.
    """
    lines = BatchLog(spark, f"{state_dir}/lines", LINE_LOG, partition_by=("bucket",))
    pairs = BatchLog(spark, f"{state_dir}/pairs", PAIR_LOG, partition_by=("bucket",))
    totals = VersionedTable(spark, f"{state_dir}/totals", TOTALS)
    known = products.select("product_id")

    def priced(sums: DataFrame) -> DataFrame:
        amount = F.coalesce(F.col("price") * F.col("total_quantity"), F.lit(0)).cast(AMOUNT).alias("total_amount")
        counts = ["product_id", "line_count", "total_quantity", "orders_count"]
        return sums.join(products.select("product_id", "price"), "product_id").select(*counts, amount)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines.write(new_lines(batch, batch_id, lines), batch_id)
        fresh = lines.of_batch(batch_id)
        ordered = fresh.where(F.col("order_id").isNotNull()).select("product_id", "order_id", _bucket("order_id").alias("bucket"))
        batch_pairs = ordered.distinct()
        seen = pairs.before(batch_id)
        if seen is not None:
            seen = in_buckets_of(seen.select("bucket", "product_id", "order_id"), ordered)
            batch_pairs = batch_pairs.join(seen, ["bucket", "product_id", "order_id"], "left_anti")
        # Only now: a shuffle by product puts all rows of a common one together.
        pairs.write(batch_pairs.join(known, "product_id", "left_semi"), batch_id)
        new_pairs = pairs.of_batch(batch_id).groupBy("product_id").agg(F.count(F.lit(1)).alias("d_orders"))
        delta = (
            fresh.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("d_lines"), F.sum("quantity").alias("d_quantity"))
            .join(new_pairs, "product_id", "full")
        )
        previous = totals.latest(before=batch_id)
        if previous is None:
            previous = spark.createDataFrame([], TOTALS)
        merged = previous.join(delta, "product_id", "full").select(
            "product_id",
            *[
                (F.coalesce(F.col(old), F.lit(0)) + F.coalesce(F.col(new), F.lit(0))).cast("bigint").alias(old)
                for old, new in (
                    ("line_count", "d_lines"),
                    ("total_quantity", "d_quantity"),
                    ("orders_count", "d_orders"),
                )
            ],
        )
        totals.write(priced(merged), batch_id)

    run_to_end(stream, on_batch, f"{state_dir}/checkpoint")
    current = totals.latest()
    if current is None:
        current = spark.createDataFrame([], TOTALS)
    return priced(current).orderBy("product_id")


def latest_orders_stream(spark: SparkSession, stream: DataFrame, state_dir: str, k: int = 10) -> DataFrame:
    """Keep the ``k`` newest orders current; late-entered old orders are merged like any other."""
    top = VersionedTable(spark, f"{state_dir}/latest", SHOP_ORDERS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous = top.latest(before=batch_id)
        candidates = batch.select(*SHOP_ORDERS.fieldNames())
        if previous is not None:
            candidates = previous.unionByName(candidates)
        top.write(latest_orders(candidates, k), batch_id)

    run_to_end(stream, on_batch, f"{state_dir}/checkpoint")
    current = top.latest()
    if current is None:
        current = spark.createDataFrame([], SHOP_ORDERS)
    return latest_orders(current, k)


def apply_product_changes_stream(
    spark: SparkSession,
    stream: DataFrame,
    products: DataFrame,
    order_items: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Apply product changes as they arrive, publishing the products table after each batch.

    Changes take effect in the order they were made (``seq``), which is not always
    the order they arrive in. A batch of later changes only is applied to the table
    that the batch before it left. A change that comes late may alter the outcome of
    all that follow, and the keys of later inserts; then the whole log is
    applied to the starting table again. So the result is the same however the changes
    are split into batches. The starting table is stored with the state, so that a
    restart goes on from the same one.
    """
    start = VersionedTable(spark, f"{state_dir}/start", PRODUCTS)
    changes = BatchLog(spark, f"{state_dir}/changes", PRODUCT_CHANGES)
    current = VersionedTable(spark, f"{state_dir}/products", PRODUCTS)
    outcomes = VersionedTable(spark, f"{state_dir}/outcomes", OUTCOMES)
    start.write(products, 0)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch, batch_id)
        fresh, known = changes.of_batch(batch_id).drop("batch").dropDuplicates(["seq"]), outcomes.latest(before=batch_id)
        table, floor = current.latest(before=batch_id), largest_key(start.latest(), "product_id")
        if known is not None:
            fresh = fresh.join(known.select("seq"), "seq", "left_anti")
            floor = F.greatest(floor, largest_key(known.where("outcome = 'inserted'"), "product_id"))
            first, last = fresh.agg(F.min("seq")).first()[0], known.agg(F.max("seq")).first()[0]
            if first is not None and last is not None and first < last:
                table = known = None
                fresh = changes.before(batch_id + 1).drop("batch").dropDuplicates(["seq"])
                floor = None
        applied = apply_product_changes(start.latest() if table is None else table, order_items, fresh, key_floor=floor)
        judged = applied.outcomes.select(*OUTCOMES.fieldNames())
        outcomes.write(judged if known is None else known.unionByName(judged), batch_id)
        current.write(applied.table, batch_id)

    run_to_end(stream, on_batch, f"{state_dir}/checkpoint")
    result = current.latest()
    return (result if result is not None else start.latest()).orderBy("product_id")


def applied_product_changes(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every change the product stream has handled, with its outcome and the reason for a rejection."""
    return VersionedTable(spark, f"{state_dir}/outcomes", OUTCOMES).latest()


def apply_directory_changes_stream(spark: SparkSession, stream: DataFrame, db: RetailTables, state_dir: str) -> DataFrame:
    """Apply directory edits as they arrive, publishing all tables after each batch; returns the rows of the directories.

    As with product changes, every edit is logged once and the whole log is
    applied to the starting tables in the order it was made, however it arrived.
    """
    tables = {name: VersionedTable(spark, f"{state_dir}/{name}", schema) for name, schema in RETAIL_TABLES.items()}
    start = {name: VersionedTable(spark, f"{state_dir}/start/{name}", schema) for name, schema in RETAIL_TABLES.items()}
    changes = BatchLog(spark, f"{state_dir}/changes", DIRECTORY_CHANGES)
    outcomes = VersionedTable(spark, f"{state_dir}/outcomes", DIRECTORY_OUTCOMES)
    for name, table in start.items():
        table.write(db.table(name), 0)
    first = RetailTables(**{name: table.latest() for name, table in start.items()})

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch, batch_id)
        logged = changes.before(batch_id + 1).drop("batch").dropDuplicates(["seq"])
        applied = apply_directory_changes(first, logged)
        outcomes.write(applied.outcomes, batch_id)
        for name, table in tables.items():
            table.write(applied.db.table(name), batch_id)

    run_to_end(stream, on_batch, f"{state_dir}/checkpoint")
    latest = {name: table.latest() for name, table in tables.items()}
    return directory_rows(first.with_tables(**{name: df for name, df in latest.items() if df is not None}))


def applied_directory_changes(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every directory edit the stream has handled, with its outcome and the reason for a rejection."""
    return VersionedTable(spark, f"{state_dir}/outcomes", DIRECTORY_OUTCOMES).latest()
