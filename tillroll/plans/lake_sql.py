"""Reference SQL (DuckDB dialect) for the lake jobs, over tables registered under their own names."""

from tillroll.operators import browse_sql, sales_sql
from tillroll.schema import KEYS, RELATIONSHIPS, RETAIL_TABLES

DEDUPE_ORDER_ITEMS_SQL = """
SELECT item_id, ANY_VALUE(quantity) AS quantity, ANY_VALUE(product_id) AS product_id,
       ANY_VALUE(order_id) AS order_id, CAST(COUNT(*) AS BIGINT) AS copies_seen
FROM order_items GROUP BY item_id ORDER BY item_id
"""


def _orphans(child: str, column: str, parent: str) -> str:
    key = KEYS[parent]
    source = "(SELECT DISTINCT * FROM order_items)" if child == "order_items" else child
    dangling = f"c.{column} IS NOT NULL AND p.{key} IS NULL"
    return f"""
SELECT '{child}.{column}' AS relationship,
       CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE {dangling}) AS BIGINT) AS dangling_keys,
       CAST(COUNT(DISTINCT c.{column}) FILTER (WHERE {dangling}) AS BIGINT) AS distinct_dangling
FROM {source} c LEFT JOIN {parent} p ON p.{key} = c.{column}"""


ORPHAN_KEYS_REPORT_SQL = (
    "\nUNION ALL".join(_orphans(r.child, r.column, r.parent) for r in RELATIONSHIPS)
    + "\nORDER BY relationship\n"
)

_ESC = "replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#x27;')"


def _cell(expr: str) -> str:
    return "'<td>' || " + _ESC.format(x=f"COALESCE(CAST({expr} AS VARCHAR), '')") + " || '</td>'"


FORMAT_REPORT_CELLS_SQL = """
SELECT o.order_id,
       CAST(o.order_id AS VARCHAR) AS order_id_text,
       COALESCE(strftime(o.order_date, '%Y-%m-%d'), '') AS order_date_text,
       COALESCE(c.surname, '') AS surname_text,
       COALESCE(s.store_name, '') AS store_name_text
FROM shop_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN stores s ON s.store_id = o.store_id
ORDER BY o.order_id
"""

EXPORT_REPORT_HTML_SQL = f"""
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
), prod AS (
  SELECT p.product_id, p.price, c.category_id AS cat_key, c.category_name AS cat_name
  FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
), groups AS (
  SELECT DISTINCT cat_key, cat_name FROM prod
), m AS (
  SELECT pr.cat_key, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * pr.price) AS amount
  FROM lines li JOIN prod pr ON pr.product_id = li.product_id
  GROUP BY pr.cat_key
), r AS (
  SELECT g.cat_key AS category_id,
         COALESCE(g.cat_name, 'Без категории') AS group_name,
         CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
         CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
         CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
  FROM groups g LEFT JOIN m ON m.cat_key IS NOT DISTINCT FROM g.cat_key
)
SELECT category_id,
       '<tr>' || {_cell('group_name')} || {_cell('total_quantity')} || {_cell('orders_count')}
       || {_cell('total_amount')} || '</tr>' AS row_html
FROM r
"""

WRITE_TABLE_SNAPSHOT_SQL = """
SELECT * FROM products
"""


def _load_stats(name: str) -> str:
    key = KEYS[name]
    return f"""
SELECT '{name}' AS table_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM {name}) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM {name}) - CAST(COUNT(*) AS BIGINT) AS duplicates_dropped,
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined
FROM (
  SELECT d.*, (d.{key} IS NULL OR d.{key} IN (
      SELECT {key} FROM (SELECT DISTINCT * FROM {name}) x
      WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)) AS bad
  FROM (SELECT DISTINCT * FROM {name}) d
) t"""


LOAD_RETAIL_TABLES_SQL = (
    "\nUNION ALL".join(_load_stats(name) for name in RETAIL_TABLES) + "\nORDER BY table_name\n"
)

RUN_SQL_QUERY_SQL = """
SELECT o.store_id, COUNT(DISTINCT o.order_id) AS orders, CAST(SUM(li.quantity) AS BIGINT) AS pieces
FROM shop_orders o JOIN (SELECT DISTINCT * FROM order_items) li ON li.order_id = o.order_id
WHERE o.order_date >= DATE '2024-01-01' AND o.store_id IS NOT NULL
GROUP BY o.store_id
ORDER BY o.store_id
"""


def _published(title: str, rows: str, columns: list[str]) -> str:
    row = " || ".join(_cell(c) for c in columns)
    return f"SELECT '{title}' AS report, '<tr>' || {row} || '</tr>' AS row_html FROM ({rows})"


_MONEY = "CAST(round(CAST({} AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))"

PUBLISH_ANALYST_REPORTS_SQL = "\nUNION ALL\n".join(
    [
        _published("Отчёт по заказам", browse_sql.ORDERS_REPORT_SQL, ["order_id", "order_date", "surname", "store_name"]),
        _published(
            "Стоимость категорий",
            browse_sql.CATEGORY_VALUE_SQL,
            ["category_name", "products_count", "total_price", _MONEY.format("average_price")],
        ),
        _published(
            "Товары по возрастанию цены",
            browse_sql.PRODUCTS_BY_PRICE_SQL,
            ["product_name", "price", "category_name", "shipper_name", "storage_address"],
        ),
        _published(
            "Товары, заказанные в течение года",
            browse_sql.PRODUCTS_ORDERED_LAST_YEAR_SQL,
            ["product_name", "category_name", "shipper_name", "storage_address"],
        ),
        _published(
            "Статистика по покупке продуктов",
            sales_sql.PRODUCT_PURCHASE_STATS_SQL,
            ["product_name", "total_quantity", "orders_count", "total_amount"],
        ),
    ]
)
