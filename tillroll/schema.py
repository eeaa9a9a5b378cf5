"""Declared schemas, keys and relationships of the retail tables.

Everything that depends on the shape of the data is declared here once, so that
the operators can stay generic: searches, label joins, cascades and change
application all look their columns up in these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(38, 2)

# Label of the sales group for products without a usable category ("no category").
NO_CATEGORY = "Без категории"


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(("category_id", LongType()), ("category_name", StringType()))
SHIPPERS = _struct(
    ("shipper_id", LongType()), ("shipper_name", StringType()), ("shipper_phone", StringType())
)
STORAGES = _struct(("storage_id", LongType()), ("storage_address", StringType()))
STORES = _struct(
    ("store_id", LongType()), ("store_name", StringType()), ("store_address", StringType())
)
CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("surname", StringType()),
    ("first_name", StringType()),
    ("patronymic", StringType()),
    ("customers_phone", StringType()),
)
PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", PRICE),
    ("category_id", LongType()),
    ("shipper_id", LongType()),
    ("storage_id", LongType()),
)
SHOP_ORDERS = _struct(
    ("order_id", LongType()),
    ("order_date", DateType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
)
ORDER_ITEMS = _struct(
    ("item_id", LongType()),
    ("quantity", IntegerType()),
    ("product_id", LongType()),
    ("order_id", LongType()),
)

# Change sets, as shop clients send them for saving.
PRODUCT_CHANGES = _struct(
    ("seq", LongType()),
    ("op", StringType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", StringType()),
    ("category_id", StringType()),
    ("shipper_id", StringType()),
    ("storage_id", StringType()),
    ("changed_at", TimestampType()),
)
DIRECTORY_CHANGES = _struct(
    ("seq", LongType()),
    ("target", StringType()),
    ("op", StringType()),
    ("row_key", LongType()),
    ("label", StringType()),
    ("detail", StringType()),
    ("changed_at", TimestampType()),
)
ORDER_CHANGES = _struct(
    ("seq", LongType()),
    ("op", StringType()),
    ("order_id", LongType()),
    ("order_date", DateType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("changed_at", TimestampType()),
)
ORDER_ITEM_CHANGES = _struct(
    ("seq", LongType()),
    ("op", StringType()),
    ("item_id", LongType()),
    ("quantity", IntegerType()),
    ("product_id", LongType()),
    ("order_id", LongType()),
    ("changed_at", TimestampType()),
)

# The fields of a product form that are typed as text and must parse.
PRODUCT_FORM_FIELDS = ("price", "category_id", "shipper_id", "storage_id")

# The eight database tables, in dependency order (parents first).
RETAIL_TABLES: dict[str, StructType] = {
    "categories": CATEGORIES,
    "shippers": SHIPPERS,
    "storages": STORAGES,
    "stores": STORES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

CHANGE_TABLES: dict[str, StructType] = {
    "product_changes": PRODUCT_CHANGES,
    "directory_changes": DIRECTORY_CHANGES,
    "order_changes": ORDER_CHANGES,
    "order_item_changes": ORDER_ITEM_CHANGES,
}

ALL_TABLES: dict[str, StructType] = {**RETAIL_TABLES, **CHANGE_TABLES}

# Column 0 of every database table is its key.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RETAIL_TABLES.items()}

# The column shown in place of a key when a table is referenced.
LABELS: dict[str, str] = {
    "categories": "category_name",
    "shippers": "shipper_name",
    "storages": "storage_address",
    "stores": "store_name",
    "customers": "surname",
    "products": "product_name",
}


@dataclass(frozen=True)
class Relationship:
    """A foreign key: ``child.column`` refers to the key of ``parent``."""

    child: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("order_items", "order_id", "shop_orders"),
    Relationship("order_items", "product_id", "products"),
    Relationship("shop_orders", "customer_id", "customers"),
    Relationship("shop_orders", "store_id", "stores"),
    Relationship("products", "category_id", "categories"),
    Relationship("products", "shipper_id", "shippers"),
    Relationship("products", "storage_id", "storages"),
)
