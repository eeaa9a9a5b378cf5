"""Reference SQL for the sales reports, written straight from their definitions.

Each statement runs in DuckDB (or Spark SQL) over the tables registered as
views under their own names, and states what the matching job returns. The
parameters are those of the scheduled jobs: reporting date 2024-02-29, whose
trailing year starts on 2023-02-28.
"""

SALES_BY_PRODUCT_LAST_YEAR_SQL = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  WHERE o.order_date BETWEEN DATE '2023-02-28' AND DATE '2024-02-29'
), m AS (
  SELECT li.product_id, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * p.price) AS amount
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.product_id
)
SELECT p.product_id, p.product_name,
       COALESCE(c.category_name, 'Без категории') AS category_name,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM products p
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN m ON m.product_id = p.product_id
ORDER BY total_quantity DESC, p.product_name NULLS LAST, p.product_id
"""

SALES_BY_PRODUCT_SQL = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
), m AS (
  SELECT li.product_id, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * p.price) AS amount
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.product_id
)
SELECT p.product_id, p.product_name,
       COALESCE(c.category_name, 'Без категории') AS category_name,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM products p
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN m ON m.product_id = p.product_id
ORDER BY total_quantity DESC, p.product_name NULLS LAST, p.product_id
"""

_SALES_BY_CATEGORY_TEMPLATE = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  {period}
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
)
SELECT g.cat_key AS category_id,
       COALESCE(g.cat_name, 'Без категории') AS group_name,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM groups g LEFT JOIN m ON m.cat_key IS NOT DISTINCT FROM g.cat_key
ORDER BY total_quantity DESC, group_name, category_id NULLS FIRST
"""

SALES_BY_CATEGORY_SQL = _SALES_BY_CATEGORY_TEMPLATE.format(period="")
SALES_BY_CATEGORY_LAST_YEAR_SQL = _SALES_BY_CATEGORY_TEMPLATE.format(
    period="WHERE o.order_date BETWEEN DATE '2023-02-28' AND DATE '2024-02-29'"
)

PRODUCT_PURCHASE_STATS_SQL = """
WITH lines AS (
  SELECT DISTINCT item_id, quantity, product_id, order_id FROM order_items
), m AS (
  SELECT li.product_id, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * p.price) AS amount
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.product_id
)
SELECT p.product_id, p.product_name,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM products p LEFT JOIN m ON m.product_id = p.product_id
ORDER BY total_quantity DESC, p.product_name NULLS LAST, p.product_id
"""

_SALES_BY_STORE_TEMPLATE = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id, o.store_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  {period}
), m AS (
  SELECT li.store_id, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * p.price) AS amount
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.store_id
)
SELECT s.store_id, s.store_name,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM stores s LEFT JOIN m ON m.store_id = s.store_id
ORDER BY total_quantity DESC, s.store_id
"""

SALES_BY_STORE_SQL = _SALES_BY_STORE_TEMPLATE.format(period="")
SALES_BY_STORE_LAST_YEAR_SQL = _SALES_BY_STORE_TEMPLATE.format(
    period="WHERE o.order_date BETWEEN DATE '2023-02-28' AND DATE '2024-02-29'"
)

CUSTOMER_PURCHASE_HISTORY_SQL = """
WITH os AS (
  SELECT customer_id, COUNT(*) AS n, MIN(order_date) AS first_d, MAX(order_date) AS last_d
  FROM shop_orders GROUP BY customer_id
), lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id, o.customer_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
), m AS (
  SELECT li.customer_id, SUM(li.quantity) AS q, SUM(li.quantity * p.price) AS amount
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.customer_id
)
SELECT c.customer_id, c.surname,
       CAST(COALESCE(os.n, 0) AS BIGINT) AS orders_count,
       os.first_d AS first_order_date, os.last_d AS last_order_date,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM customers c
LEFT JOIN os ON os.customer_id = c.customer_id
LEFT JOIN m ON m.customer_id = c.customer_id
ORDER BY c.customer_id
"""

ORDER_TOTALS_SQL = """
WITH lines AS (
  SELECT DISTINCT item_id, quantity, product_id, order_id FROM order_items
), m AS (
  SELECT li.order_id, COUNT(*) AS n, SUM(li.quantity) AS q, SUM(li.quantity * p.price) AS amount
  FROM lines li LEFT JOIN products p ON p.product_id = li.product_id
  GROUP BY li.order_id
)
SELECT o.order_id, o.order_date, o.customer_id, o.store_id,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM shop_orders o LEFT JOIN m ON m.order_id = o.order_id
ORDER BY o.order_id
"""

TOP_PRODUCTS_LAST_YEAR_SQL = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  WHERE o.order_date BETWEEN DATE '2023-02-28' AND DATE '2024-02-29'
), m AS (
  SELECT li.product_id, CAST(COALESCE(SUM(li.quantity), 0) AS BIGINT) AS total_quantity,
         CAST(COUNT(DISTINCT li.order_id) AS BIGINT) AS orders_count
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.product_id
), ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, product_id) AS INT) AS rank, *
  FROM m
)
SELECT r.rank, r.product_id, p.product_name,
       COALESCE(c.category_name, 'Без категории') AS category_name,
       r.total_quantity, r.orders_count
FROM ranked r JOIN products p ON p.product_id = r.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
WHERE r.rank <= 10
ORDER BY r.rank
"""

MONTHLY_SALES_BY_STORE_SQL = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id, o.store_id,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  WHERE o.order_date IS NOT NULL AND o.store_id IS NOT NULL
), m AS (
  SELECT li.store_id, li.month, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * p.price) AS amount
  FROM lines li JOIN products p ON p.product_id = li.product_id
  GROUP BY li.store_id, li.month
)
SELECT s.store_id, s.store_name, m.month,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(m.n AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM stores s JOIN m ON m.store_id = s.store_id
ORDER BY s.store_id, m.month
"""

SALES_BY_SHIPPER_SQL = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
), prod AS (
  SELECT p.product_id, p.price, s.shipper_id AS grp_key, s.shipper_name AS grp_name
  FROM products p LEFT JOIN shippers s ON s.shipper_id = p.shipper_id
), groups AS (
  SELECT DISTINCT grp_key, grp_name FROM prod
), m AS (
  SELECT pr.grp_key, SUM(li.quantity) AS q, COUNT(DISTINCT li.order_id) AS n,
         SUM(li.quantity * pr.price) AS amount
  FROM lines li JOIN prod pr ON pr.product_id = li.product_id
  GROUP BY pr.grp_key
)
SELECT g.grp_key AS shipper_id, g.grp_name AS shipper_name,
       CAST(COALESCE(m.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(m.amount, 0) AS DECIMAL(38,2)) AS total_amount
FROM groups g LEFT JOIN m ON m.grp_key IS NOT DISTINCT FROM g.grp_key
ORDER BY total_quantity DESC, shipper_id NULLS FIRST
"""

DORMANT_CUSTOMERS_SQL = """
WITH o AS (
  SELECT customer_id, COUNT(*) AS n, MAX(order_date) AS last_d
  FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-02-29'
  GROUP BY customer_id
)
SELECT c.customer_id, c.surname, CAST(o.n AS BIGINT) AS orders_count, o.last_d AS last_order_date
FROM customers c JOIN o ON o.customer_id = c.customer_id
WHERE o.last_d < DATE '2023-02-28'
ORDER BY last_order_date, c.customer_id
"""

BASKET_SIZE_BY_STORE_SQL = """
WITH lines AS (
  SELECT DISTINCT li.item_id, li.quantity, li.product_id, li.order_id, o.store_id
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  WHERE o.store_id IS NOT NULL
), per_order AS (
  SELECT store_id, order_id, COUNT(*) AS n_lines, COALESCE(SUM(quantity), 0) AS pieces
  FROM lines GROUP BY store_id, order_id
)
SELECT s.store_id, s.store_name, CAST(COUNT(*) AS BIGINT) AS orders_with_lines,
       CAST(SUM(p.n_lines) AS DOUBLE) / COUNT(*) AS avg_lines,
       CAST(SUM(p.pieces) AS DOUBLE) / COUNT(*) AS avg_pieces
FROM stores s JOIN per_order p ON p.store_id = s.store_id
GROUP BY s.store_id, s.store_name
ORDER BY s.store_id
"""
