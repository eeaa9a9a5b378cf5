"""Reference SQL (DuckDB dialect) for the checks, additions and deletes of the change sets.

The statements restate each operator's rules set-wise over the tables
registered under their own names: blank means only whitespace in Python's
sense, ids are ASCII digits fitting a BIGINT, a price is an optional minus,
1 to 10 digits and an optional point with 1 or 2 digits; new keys follow the
largest existing one in ``seq`` order; "today" is 2025-01-01. Change
application in ``seq`` order has no statement here; it is checked against a
step-by-step replay instead.
"""

from tillroll.functions.text import WHITESPACE_CLASS

_WS = WHITESPACE_CLASS


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({col}, '^[{_WS}]*$'))"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _id_ok(col: str) -> str:
    s = _strip(col)
    return f"({col} IS NULL OR (regexp_matches({s}, '^[0-9]+$') AND TRY_CAST({s} AS BIGINT) IS NOT NULL))"


def _price_ok(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({_strip(col)}, '^-?[0-9]{{1,10}}(\\.[0-9]{{1,2}})?$'))"


_PRODUCT_OK = (
    f"(NOT {_blank('product_name')} AND {_price_ok('price')} AND {_id_ok('category_id')} "
    f"AND {_id_ok('shipper_id')} AND {_id_ok('storage_id')})"
)
_PARSED = (
    f"product_name, CAST({_strip('price')} AS DECIMAL(12,2)) AS price, "
    f"CAST({_strip('category_id')} AS BIGINT) AS category_id, "
    f"CAST({_strip('shipper_id')} AS BIGINT) AS shipper_id, "
    f"CAST({_strip('storage_id')} AS BIGINT) AS storage_id"
)

VALIDATE_PRODUCTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM product_changes WHERE op IN ('insert', 'update')),
r AS (
  SELECT seq,
         CASE WHEN {_blank('product_name')} THEN 'blank name'
              WHEN price = '' OR category_id = '' OR shipper_id = '' OR storage_id = '' THEN 'empty field'
         END AS reason
  FROM c
)
SELECT seq, reason IS NULL AS valid, reason FROM r ORDER BY seq
"""

VALIDATE_REQUIRED_NAME_SQL = f"""
SELECT DISTINCT seq, target, NOT {_blank('label')} AS valid
FROM directory_changes
WHERE target IN ('categories', 'customers') AND op IN ('insert', 'update')
ORDER BY seq
"""

VALIDATE_NEW_MASTER_SQL = f"""
SELECT DISTINCT seq, target,
       NOT ((row_key IS NULL OR row_key <= 0) AND {_blank('label')}) AS valid
FROM directory_changes
WHERE target IN ('shippers', 'storages', 'stores') AND op IN ('insert', 'update')
ORDER BY seq
"""

INSERT_PRODUCTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM product_changes WHERE op = 'insert'),
a AS (SELECT * FROM c WHERE {_PRODUCT_OK})
SELECT seq,
       (SELECT COALESCE(MAX(product_id), 0) FROM products) + ROW_NUMBER() OVER (ORDER BY seq) AS product_id,
       {_PARSED}
FROM a ORDER BY seq
"""

UPDATE_PRODUCTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM product_changes WHERE op = 'update'),
v AS (
  SELECT product_id, seq, {_PARSED} FROM c
  WHERE {_PRODUCT_OK} AND product_id IN (SELECT product_id FROM products)
),
l AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT p.product_id,
       CASE WHEN l.seq IS NULL THEN p.product_name ELSE l.product_name END AS product_name,
       CASE WHEN l.seq IS NULL THEN p.price ELSE l.price END AS price,
       CASE WHEN l.seq IS NULL THEN p.category_id ELSE l.category_id END AS category_id,
       CASE WHEN l.seq IS NULL THEN p.shipper_id ELSE l.shipper_id END AS shipper_id,
       CASE WHEN l.seq IS NULL THEN p.storage_id ELSE l.storage_id END AS storage_id
FROM products p LEFT JOIN l ON l.product_id = p.product_id
ORDER BY p.product_id
"""

DELETE_PRODUCTS_RESTRICT_SQL = """
WITH k AS (
  SELECT DISTINCT product_id FROM product_changes WHERE op = 'delete' AND product_id IS NOT NULL
)
SELECT k.product_id,
       CASE WHEN k.product_id NOT IN (SELECT product_id FROM products) THEN 'absent'
            WHEN k.product_id IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM k ORDER BY k.product_id
"""

CREATE_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes WHERE op = 'insert')
SELECT seq, order_id AS temp_id,
       (SELECT COALESCE(MAX(order_id), 0) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY seq) AS order_id,
       COALESCE(order_date, DATE '2025-01-01') AS order_date, customer_id, store_id
FROM c ORDER BY seq
"""

ADD_STORE_ORDERS_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM order_changes
  WHERE op = 'insert' AND store_id IN (SELECT store_id FROM stores)
)
SELECT seq,
       (SELECT COALESCE(MAX(order_id), 0) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY seq) AS order_id,
       COALESCE(order_date, DATE '2025-01-01') AS order_date,
       COALESCE(customer_id, (SELECT MIN(customer_id) FROM customers)) AS customer_id,
       store_id
FROM c ORDER BY seq
"""

ADD_ORDER_ITEMS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_item_changes WHERE op = 'insert'),
r AS (
  SELECT *,
         CASE WHEN order_id IS NULL OR order_id <= 0 THEN 'unsaved order'
              WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'no order'
              WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'no product'
         END AS reason
  FROM c
)
SELECT seq,
       CASE WHEN reason IS NULL THEN
         (SELECT COALESCE(MAX(item_id), 0) FROM order_items)
         + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS item_id,
       CASE WHEN reason IS NULL THEN COALESCE(quantity, 1) END AS quantity,
       product_id, order_id, reason
FROM r ORDER BY seq
"""


def _add_products_under(parent: str, parents: str, category: str, shipper: str, storage: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT * FROM product_changes WHERE op = 'insert'),
a AS (
  SELECT seq, {_PARSED} FROM c
  WHERE {_PRODUCT_OK} AND {parent} IS NOT NULL
    AND CAST({_strip(parent)} AS BIGINT) IN (SELECT {parent} FROM {parents})
)
SELECT seq,
       (SELECT COALESCE(MAX(product_id), 0) FROM products) + ROW_NUMBER() OVER (ORDER BY seq) AS product_id,
       product_name,
       COALESCE(price, CAST(0 AS DECIMAL(12,2))) AS price,
       {category} AS category_id,
       {shipper} AS shipper_id,
       {storage} AS storage_id
FROM a ORDER BY seq
"""


ADD_SHIPPER_PRODUCTS_SQL = _add_products_under(
    parent="shipper_id",
    parents="shippers",
    category="COALESCE(category_id, (SELECT MIN(category_id) FROM categories))",
    shipper="shipper_id",
    storage="COALESCE(storage_id, (SELECT MIN(storage_id) FROM storages))",
)

ADD_STORAGE_PRODUCTS_SQL = _add_products_under(
    parent="storage_id",
    parents="storages",
    category="COALESCE(category_id, (SELECT MIN(category_id) FROM categories))",
    shipper="COALESCE(shipper_id, (SELECT MIN(shipper_id) FROM shippers))",
    storage="storage_id",
)

DELETE_ORDERS_CASCADE_SQL = """
WITH k AS (SELECT DISTINCT order_id FROM order_changes WHERE op = 'delete' AND order_id IS NOT NULL)
SELECT 'shop_orders' AS table_name, order_id AS row_key FROM shop_orders
WHERE order_id IN (SELECT order_id FROM k)
UNION ALL
SELECT DISTINCT 'order_items', item_id FROM order_items WHERE order_id IN (SELECT order_id FROM k)
ORDER BY table_name, row_key
"""

DELETE_STORES_CASCADE_SQL = """
WITH k AS (
  SELECT DISTINCT row_key AS store_id FROM directory_changes
  WHERE target = 'stores' AND op = 'delete' AND row_key IS NOT NULL
),
o AS (SELECT order_id FROM shop_orders WHERE store_id IN (SELECT store_id FROM k))
SELECT 'stores' AS table_name, store_id AS row_key FROM stores WHERE store_id IN (SELECT store_id FROM k)
UNION ALL
SELECT 'shop_orders', order_id FROM o
UNION ALL
SELECT DISTINCT 'order_items', item_id FROM order_items WHERE order_id IN (SELECT order_id FROM o)
ORDER BY table_name, row_key
"""

DELETE_STORAGES_CASCADE_SQL = """
WITH k AS (
  SELECT DISTINCT row_key AS storage_id FROM directory_changes
  WHERE target = 'storages' AND op = 'delete' AND row_key IS NOT NULL
),
b AS (
  SELECT DISTINCT storage_id FROM products
  WHERE storage_id IN (SELECT storage_id FROM k)
    AND product_id IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
),
f AS (SELECT storage_id FROM k WHERE storage_id NOT IN (SELECT storage_id FROM b))
SELECT 'storages' AS table_name, storage_id AS row_key, 'deleted' AS outcome FROM storages
WHERE storage_id IN (SELECT storage_id FROM f)
UNION ALL
SELECT 'products', product_id, 'deleted' FROM products WHERE storage_id IN (SELECT storage_id FROM f)
UNION ALL
SELECT 'storages', storage_id, 'blocked' FROM b
ORDER BY table_name, row_key
"""
