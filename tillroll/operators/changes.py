"""Applying change sets (inserts, updates, deletes) to a keyed table, in ``seq`` order.

Clients send edits as rows ``(seq, op, key, fields...)``; they take effect in
increasing ``seq``. An update or delete only succeeds on a row that exists at
that point, a delete may be blocked by child rows, and inserts get fresh keys
after the largest existing one.

A row-by-row replay would be one task. Here the replay is a fixed number of
joins and grouped aggregations, all keyed by the table key:

* Inserted keys are never reused, and a key that child rows block becomes free
  once and for all when the last of them goes, so a key's life is one interval: it
  exists from its creation (before all changes if it was in the table, else at
  its insert) until its first unblocked delete after that.
* Per key, ``min`` aggregations find the creation and that first delete; every
  change is then judged against its key's interval, and the last accepted
  update per key is picked with ``max_by`` over ``seq``.

All aggregations are partial (map-side), so a key edited very often does not
pile its changes into one task before the shuffle; the remaining joins are
sort-merge joins whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_blank, parse_id, parse_price, well_formed_id, well_formed_price
from tillroll.operators.keys import allocate_keys
from tillroll.operators.joins import left_join_on_key
from tillroll.operators.validation import unique_changes
from tillroll.schema import PRODUCT_FORM_FIELDS

MIN_SEQ = -(2**63)
MAX_SEQ = 2**63 - 1
PRODUCT_FIELDS = PRODUCT_FORM_FIELDS


@dataclass(frozen=True)
class Applied:
    """The new table and one outcome row per change: ``seq, op, key, outcome, reason``."""

    table: DataFrame
    outcomes: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == "rejected")


def apply_in_order(
    current: DataFrame,
    key: str,
    changes: DataFrame,
    set_columns: list[str],
    blocking_keys: DataFrame | None = None,
    key_floor: Column | None = None,
) -> Applied:
    """Apply ``changes`` to ``current`` in increasing ``seq``.

    ``changes`` holds one row per ``seq`` with ``op``, ``key``, ``reason`` (why
    the fields are refused, NULL if they are fine) and the parsed values of
    ``set_columns``. Inserts and updates write ``set_columns``; columns not
    among them keep their value on update and are NULL on insert.
    ``blocking_keys`` (one column, named anything) lists keys still referenced
    by child rows: deleting them is refused. A second column may hold the ``seq`` at
    which that child row itself goes, NULL if it stays. ``key_floor`` is a key already
    handed out (inserted keys start above it, see ``allocate_keys``).
    """
    ins = F.col("op") == "insert"
    events = changes.select("seq", "op", key, "reason", *set_columns)
    new_rows = allocate_keys(
        events.where(ins & F.col("reason").isNull()).drop(key), current, key, floor=key_floor
    )
    # Every step below reads the changes with their keys resolved; materialise
    # them once so the key allocation and the de-duplication run only once.
    events = (
        events.where(~ins | F.col("reason").isNotNull())
        .withColumn(key, F.when(~ins, F.col(key)))
        .unionByName(new_rows.select(*events.columns))
        .checkpoint(eager=True)
    )

    event_keys = events.where(F.col(key).isNotNull()).select(key).distinct()
    initial = current.select(key).join(event_keys, key, "left_semi").withColumn("_initial", F.lit(True))
    info = events.groupBy(key).agg(
        F.min(F.when(ins & F.col("reason").isNull(), F.col("seq"))).alias("_ins_seq")
    ).join(initial, key, "left")
    if blocking_keys is not None:
        deleted_keys = events.where(F.col("op") == "delete").select(key).distinct()
        column, *gone = blocking_keys.columns
        gone = F.coalesce(F.col(gone[0]), F.lit(MAX_SEQ)) if gone else F.lit(MAX_SEQ)
        blocked = blocking_keys.select(F.col(column).alias(key), gone.alias("_gone")).join(deleted_keys, key, "left_semi")
        info = info.join(blocked.groupBy(key).agg(F.max("_gone").alias("_free_after")), key, "left")
    else:
        info = info.withColumn("_free_after", F.lit(None).cast("bigint"))
    info = info.select(
        key,
        F.when(F.col("_initial"), F.lit(MIN_SEQ)).otherwise(F.col("_ins_seq")).alias("_from"),
        F.coalesce(F.col("_free_after"), F.lit(MIN_SEQ)).alias("_free_after"),
    )
    judged = left_join_on_key(events, info, key).withColumn("_blocked", F.col("seq") <= F.col("_free_after"))
    first_delete = (
        judged.where((F.col("op") == "delete") & (F.col("seq") > F.col("_from")) & ~F.col("_blocked"))
        .groupBy(key)
        .agg(F.min("seq").alias("_until"))
    )
    judged = left_join_on_key(judged, first_delete, key)
    exists = (
        F.col("_from").isNotNull()
        & (F.col("seq") > F.col("_from"))
        & (F.col("_until").isNull() | (F.col("seq") <= F.col("_until")))
    )
    exists = F.coalesce(exists, F.lit(False))
    op = F.col("op")
    outcome = (
        F.when(ins, F.when(F.col("reason").isNull(), "inserted").otherwise("rejected"))
        .when(op == "update", F.when(F.col("reason").isNull() & exists, "updated").otherwise("rejected"))
        .when(op == "delete", F.when(exists & ~F.col("_blocked"), "deleted").otherwise("rejected"))
        .otherwise("rejected")
    )
    reason = (
        F.when(ins, F.col("reason"))
        .when(op == "update", F.coalesce(F.col("reason"), F.when(~exists, F.lit("absent"))))
        .when(op == "delete", F.when(~exists, F.lit("absent")).when(F.col("_blocked"), F.lit("blocked")))
        .otherwise(F.lit("unknown op"))
    )
    # Both the new table and the outcome report read the judged changes: write them
    # once to the checkpoint folder, which also cuts the lineage of the joins above.
    judged = judged.select(
        "seq", "op", key, outcome.alias("outcome"), reason.alias("reason"), *set_columns
    ).checkpoint(eager=True)

    deleted = judged.where(F.col("outcome") == "deleted").select(key)
    last_update = (
        judged.where(F.col("outcome") == "updated")
        .groupBy(key)
        .agg(F.max_by(F.struct(*set_columns), "seq").alias("_upd"))
    )
    types = {f.name: f.dataType for f in current.schema.fields}
    inserted = judged.where(F.col("outcome") == "inserted").select(
        *[
            F.col(c).cast(types[c]) if c == key or c in set_columns else F.lit(None).cast(types[c]).alias(c)
            for c in current.columns
        ]
    )
    table = (
        current.unionByName(inserted)
        .join(deleted, key, "left_anti")
        .join(last_update, key, "left")
        .select(
            *[
                F.when(F.col("_upd").isNotNull(), F.col(f"_upd.{c}")).otherwise(F.col(c)).cast(types[c]).alias(c)
                if c in set_columns
                else F.col(c)
                for c in current.columns
            ]
        )
    )
    return Applied(table, judged.select("seq", "op", key, "outcome", "reason"))


def product_change_reason() -> Column:
    """Why a product insert or update is refused, or NULL (blank name, empty or malformed field)."""
    reason = F.when(is_blank(F.col("product_name")), F.lit("blank name"))
    for field in PRODUCT_FIELDS:
        reason = reason.when(F.col(field) == "", F.lit(f"empty {field}"))
    reason = reason.when(F.col("price").isNotNull() & ~well_formed_price(F.col("price")), F.lit("malformed price"))
    for field in PRODUCT_FIELDS[1:]:
        reason = reason.when(F.col(field).isNotNull() & ~well_formed_id(F.col(field)), F.lit(f"malformed {field}"))
    return reason


def parsed_product_changes(product_changes: DataFrame) -> DataFrame:
    """One row per ``seq`` with the refusal reason and typed field values."""
    edits = F.col("op").isin("insert", "update")
    return unique_changes(product_changes).select(
        "seq",
        "op",
        "product_id",
        F.when(edits, product_change_reason()).alias("reason"),
        "product_name",
        parse_price(F.col("price")).alias("price"),
        *[parse_id(F.col(f)).alias(f) for f in PRODUCT_FIELDS[1:]],
    )


PRODUCT_SET_COLUMNS = ["product_name", "price", "category_id", "shipper_id", "storage_id"]


def apply_product_changes(
    products: DataFrame, order_items: DataFrame, product_changes: DataFrame, key_floor: Column | None = None
) -> Applied:
    """Validate and apply product inserts, edits and deletes; a product on an order line cannot go."""
    return apply_in_order(
        products,
        "product_id",
        parsed_product_changes(product_changes),
        PRODUCT_SET_COLUMNS,
        blocking_keys=order_items.select("product_id").where(F.col("product_id").isNotNull()),
        key_floor=key_floor,
    )


def insert_products(products: DataFrame, product_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New products from valid insert entries: ``(accepted rows with their keys, refused rows)``."""
    inserts = parsed_product_changes(product_changes.where(F.col("op") == "insert"))
    accepted = allocate_keys(inserts.where(F.col("reason").isNull()).drop("product_id"), products, "product_id")
    accepted = accepted.select("seq", "product_id", *PRODUCT_SET_COLUMNS).orderBy("seq")
    refused = inserts.where(F.col("reason").isNotNull()).select("seq", "product_name", "reason")
    return accepted, refused


def update_products(products: DataFrame, product_changes: DataFrame) -> Applied:
    """Whole-row edits by key; the last valid edit of a product wins."""
    edits = parsed_product_changes(product_changes.where(F.col("op") == "update"))
    return apply_in_order(products, "product_id", edits, PRODUCT_SET_COLUMNS)


def delete_products_restrict(
    products: DataFrame, order_items: DataFrame, product_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete products named by delete changes unless an order line refers to them.

    Returns ``(outcomes, new_products)``; outcome is ``absent``, ``blocked`` or ``deleted``.
    """
    keys = (
        product_changes.where((F.col("op") == "delete") & F.col("product_id").isNotNull())
        .select("product_id")
        .distinct()
    )
    present = products.select("product_id").join(keys, "product_id", "left_semi").withColumn("_present", F.lit(True))
    used = (
        order_items.select("product_id")
        .join(keys, "product_id", "left_semi")
        .distinct()
        .withColumn("_used", F.lit(True))
    )
    outcomes = (
        keys.join(present, "product_id", "left")
        .join(used, "product_id", "left")
        .select(
            "product_id",
            F.when(F.col("_present").isNull(), "absent")
            .when(F.col("_used"), "blocked")
            .otherwise("deleted")
            .alias("outcome"),
        )
    )
    deleted = outcomes.where(F.col("outcome") == "deleted").select("product_id")
    return outcomes.orderBy("product_id"), products.join(deleted, "product_id", "left_anti")


# Directory tables: which change columns feed which table columns.
DIRECTORY_COLUMNS: dict[str, dict[str, str]] = {
    "categories": {"category_name": "label"},
    "customers": {"surname": "label", "customers_phone": "detail"},
    "shippers": {"shipper_name": "label", "shipper_phone": "detail"},
    "storages": {"storage_address": "label"},
    "stores": {"store_name": "label", "store_address": "detail"},
}
DIRECTORY_KEYS = {
    "categories": "category_id",
    "customers": "customer_id",
    "shippers": "shipper_id",
    "storages": "storage_id",
    "stores": "store_id",
}
# Directories whose blank label is refused only on rows not saved yet.
LABEL_REQUIRED_ONLY_WHEN_NEW = ("shippers", "storages", "stores")


def directory_change_set(directory_changes: DataFrame, target: str) -> DataFrame:
    """The changes of one directory in the shape ``apply_in_order`` takes."""
    key = DIRECTORY_KEYS[target]
    blank = is_blank(F.col("label"))
    if target in LABEL_REQUIRED_ONLY_WHEN_NEW:
        unsaved = F.col("row_key").isNull() | (F.col("row_key") <= 0)
        blank = blank & (unsaved | (F.col("op") == "insert"))
    rows = unique_changes(directory_changes.where(F.col("target") == target))
    return rows.select(
        "seq",
        "op",
        F.col("row_key").alias(key),
        F.when(F.col("op").isin("insert", "update") & blank, F.lit("blank label")).alias("reason"),
        *[F.col(src).alias(dst) for dst, src in DIRECTORY_COLUMNS[target].items()],
    )


def apply_directory(
    table: DataFrame, target: str, directory_changes: DataFrame, blocking_keys: DataFrame | None
) -> Applied:
    return apply_in_order(
        table,
        DIRECTORY_KEYS[target],
        directory_change_set(directory_changes, target),
        list(DIRECTORY_COLUMNS[target]),
        blocking_keys,
    )


def apply_category_changes(categories: DataFrame, products: DataFrame, directory_changes: DataFrame) -> Applied:
    """Category inserts, renames and deletes; a category still used by a product cannot go."""
    used = products.select("category_id").where(F.col("category_id").isNotNull())
    return apply_directory(categories, "categories", directory_changes, used)


def apply_customer_changes(customers: DataFrame, shop_orders: DataFrame, directory_changes: DataFrame) -> Applied:
    """Customer upserts and deletes; a customer with orders cannot go."""
    used = shop_orders.select("customer_id").where(F.col("customer_id").isNotNull())
    return apply_directory(customers, "customers", directory_changes, used)


def insert_rows(table: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` added under fresh keys after its largest one, numbered by ``seq``.

    ``rows`` carries ``seq`` and any of the table's non-key columns; missing
    columns are NULL.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    new = allocate_keys(rows.drop(key) if key in rows.columns else rows, table, key)
    return table.unionByName(
        new.select(
            *[
                (F.col(c) if c in new.columns else F.lit(None)).cast(types[c]).alias(c)
                for c in table.columns
            ]
        )
    )


def update_rows(table: DataFrame, key: str, patch: DataFrame) -> DataFrame:
    """Set the columns present in ``patch`` on the rows with its keys; other columns keep their values.

    A patch value may be NULL, which sets the column to NULL: a match flag, not
    ``coalesce``, decides which value wins. Keys naming no row change nothing.
    """
    changed = [c for c in patch.columns if c != key]
    renamed = patch.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed]).withColumn("_hit", F.lit(True))
    joined = table.join(renamed, key, "left")
    return joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
            if c in changed
            else F.col(c)
            for c in table.columns
        ]
    )
