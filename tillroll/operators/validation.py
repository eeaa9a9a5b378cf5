"""Form checks, re-aimed from one form to a whole change set.

Each check returns one row per change (copies of a ``seq`` count once) with a
``valid`` flag, and can split the set into ``(valid, rejected)``. They look
only for blanks, as the forms do; malformed numbers are caught later, when a
change is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_blank
from tillroll.schema import PRODUCT_FORM_FIELDS

PRODUCT_FIELDS = PRODUCT_FORM_FIELDS
REQUIRED_NAME_TARGETS = ("categories", "customers")
MASTER_TARGETS = ("shippers", "storages", "stores")
EDITS = ("insert", "update")


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: re-sent copies are identical, so any copy will do."""
    return changes.dropDuplicates(["seq"])


def product_form_reason() -> F.Column:
    """Why a product form entry is refused, or NULL: a blank name, or an empty-string field."""
    empty = F.lit(False)
    for field in PRODUCT_FIELDS:
        empty = empty | F.coalesce(F.col(field) == F.lit(""), F.lit(False))
    return F.when(is_blank(F.col("product_name")), F.lit("blank name")).when(empty, F.lit("empty field"))


def check_products(product_changes: DataFrame) -> DataFrame:
    """Product inserts and updates with ``valid`` and ``reason``."""
    rows = unique_changes(product_changes.where(F.col("op").isin(*EDITS)))
    return rows.select("seq", product_form_reason().alias("reason")).select(
        "seq", F.col("reason").isNull().alias("valid"), "reason"
    )


def check_required_name(directory_changes: DataFrame) -> DataFrame:
    """Category and customer inserts and updates: the name or surname must not be blank."""
    rows = unique_changes(
        directory_changes.where(
            F.col("target").isin(*REQUIRED_NAME_TARGETS) & F.col("op").isin(*EDITS)
        )
    )
    return rows.select("seq", "target", (~is_blank(F.col("label"))).alias("valid"))


def check_new_master(directory_changes: DataFrame) -> DataFrame:
    """Shipper, storage and store entries: a blank label is refused only on unsaved rows."""
    rows = unique_changes(
        directory_changes.where(F.col("target").isin(*MASTER_TARGETS) & F.col("op").isin(*EDITS))
    )
    unsaved = F.col("row_key").isNull() | (F.col("row_key") <= 0)
    return rows.select("seq", "target", (~(unsaved & is_blank(F.col("label")))).alias("valid"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` halves of a checked change set."""
    return checked.where(F.col("valid")), checked.where(~F.col("valid"))


def validate_products(product_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(check_products(product_changes))


def validate_required_name(directory_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(check_required_name(directory_changes))


def validate_new_master(directory_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(check_new_master(directory_changes))
