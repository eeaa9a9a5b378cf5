"""Reference SQL for the browsers, searches, drill-downs and catalogue reports.

Each statement states what the matching scheduled job returns, with that job's
parameters written in. Searches use ILIKE with the backslash as escape
character; labels of browsers come from inner joins, those of reports from
left joins.
"""

PRODUCTS_RESOLVED_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name, s.shipper_name, w.storage_address
FROM products p
JOIN categories c ON c.category_id = p.category_id
JOIN shippers s ON s.shipper_id = p.shipper_id
JOIN storages w ON w.storage_id = p.storage_id
ORDER BY p.product_id
"""

ORDERS_RESOLVED_SQL = """
SELECT o.order_id, o.order_date, c.surname, s.store_name
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN stores s ON s.store_id = o.store_id
ORDER BY o.order_date DESC NULLS FIRST, o.order_id DESC
"""

ORDER_LINES_SQL = """
SELECT DISTINCT li.item_id, li.quantity, p.product_name, li.order_id
FROM order_items li
JOIN shop_orders o ON o.order_id = li.order_id
JOIN products p ON p.product_id = li.product_id
ORDER BY li.order_id, li.item_id
"""

CATEGORY_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, p.category_id, s.shipper_name, w.storage_address
FROM products p
JOIN shippers s ON s.shipper_id = p.shipper_id
JOIN storages w ON w.storage_id = p.storage_id
WHERE p.category_id IN (SELECT category_id FROM categories)
ORDER BY p.category_id, p.product_id
"""

SHIPPER_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name, p.shipper_id, w.storage_address
FROM products p
JOIN categories c ON c.category_id = p.category_id
JOIN storages w ON w.storage_id = p.storage_id
WHERE p.shipper_id IN (SELECT shipper_id FROM shippers)
ORDER BY p.shipper_id, p.product_id
"""

STORAGE_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name, s.shipper_name, p.storage_id
FROM products p
JOIN categories c ON c.category_id = p.category_id
JOIN shippers s ON s.shipper_id = p.shipper_id
WHERE p.storage_id IN (SELECT storage_id FROM storages)
ORDER BY p.storage_id, p.product_id
"""

STORE_ORDERS_SQL = """
SELECT o.order_id, o.order_date, c.surname, o.store_id
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
WHERE o.store_id IN (SELECT store_id FROM stores)
ORDER BY o.store_id, o.order_id
"""

ORDER_CUSTOMER_PHONE_SQL = """
SELECT o.order_id, o.customer_id, COALESCE(c.customers_phone, '') AS customers_phone
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_id
"""

PRODUCT_PICKER_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
ORDER BY p.product_name NULLS LAST, p.product_id
"""

PRODUCT_KEY_CHOICES_SQL = """
SELECT 'category_id' AS fk_column, category_id AS fk_key, category_name AS label FROM categories
UNION ALL
SELECT 'shipper_id', shipper_id, shipper_name FROM shippers
UNION ALL
SELECT 'storage_id', storage_id, storage_address FROM storages
ORDER BY fk_column, fk_key
"""

LOOKUP_PRODUCTS_BY_KEY_SQL = """
SELECT * FROM products
WHERE product_id IN (SELECT product_id FROM product_changes WHERE product_id > 0)
ORDER BY product_id
"""

BROWSE_CUSTOMERS_SQL = """
SELECT * FROM customers ORDER BY customer_id
"""

SEARCH_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name, s.shipper_name, w.storage_address
FROM products p
JOIN categories c ON c.category_id = p.category_id
JOIN shippers s ON s.shipper_id = p.shipper_id
JOIN storages w ON w.storage_id = p.storage_id
WHERE p.product_name ILIKE '%мол%' ESCAPE '\\'
ORDER BY p.product_id
"""

SEARCH_CATEGORIES_SQL = """
SELECT * FROM categories WHERE category_name ILIKE '%ПРОДУКТЫ%' ESCAPE '\\' ORDER BY category_id
"""

SEARCH_CUSTOMERS_BY_PHONE_SQL = """
SELECT * FROM customers WHERE customers_phone ILIKE '%555-0%' ESCAPE '\\' ORDER BY customer_id
"""

SEARCH_SHIPPERS_SQL = """
SELECT * FROM shippers WHERE shipper_name ILIKE '%o''h%' ESCAPE '\\' ORDER BY shipper_id
"""

SEARCH_STORAGES_SQL = """
SELECT * FROM storages WHERE storage_address ILIKE '%лесная%' ESCAPE '\\' ORDER BY storage_id
"""

SEARCH_STORES_SQL = """
SELECT * FROM stores WHERE store_name ILIKE '%r_v%' ESCAPE '\\' ORDER BY store_id
"""

PRODUCTS_BY_SHIPPER_NAME_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name, s.shipper_name, w.storage_address
FROM products p
JOIN categories c ON c.category_id = p.category_id
JOIN shippers s ON s.shipper_id = p.shipper_id
JOIN storages w ON w.storage_id = p.storage_id
WHERE s.shipper_name = 'ООО «Северный обоз»'
ORDER BY p.product_id
"""

SEARCH_ORDERS_BY_SURNAME_SQL = """
SELECT * FROM shop_orders
WHERE customer_id IN (SELECT customer_id FROM customers WHERE surname ILIKE '%ова%' ESCAPE '\\')
ORDER BY order_id
"""

SEARCH_ORDERS_BY_NUMBER_SQL = """
SELECT * FROM shop_orders
WHERE order_id = 4
   OR customer_id IN (SELECT customer_id FROM customers WHERE surname ILIKE '%4%' ESCAPE '\\')
ORDER BY order_id
"""

ORDERS_SCOPE_SQL = """
SELECT * FROM shop_orders WHERE store_id = 1 ORDER BY order_id
"""

LATEST_ORDERS_SQL = """
SELECT * FROM shop_orders ORDER BY order_date DESC NULLS FIRST, order_id DESC LIMIT 10
"""

ORDERS_VIEW_SQL = """
WITH latest AS (
  SELECT * FROM shop_orders ORDER BY order_date DESC NULLS FIRST, order_id DESC LIMIT 10
)
SELECT l.order_id, l.order_date, c.surname, s.store_name
FROM latest l
JOIN customers c ON c.customer_id = l.customer_id
JOIN stores s ON s.store_id = l.store_id
ORDER BY l.order_date DESC NULLS FIRST, l.order_id DESC
"""

MANAGER_ORDERS_VIEW_SQL = """
WITH candidates AS (
  SELECT * FROM shop_orders
  WHERE store_id = 1
    AND customer_id IN (SELECT customer_id FROM customers WHERE surname ILIKE '%ова%' ESCAPE '\\')
  ORDER BY order_date DESC NULLS FIRST, order_id DESC LIMIT 10
)
SELECT l.order_id, l.order_date, c.surname, s.store_name
FROM candidates l
JOIN customers c ON c.customer_id = l.customer_id
JOIN stores s ON s.store_id = l.store_id
ORDER BY l.order_date DESC NULLS FIRST, l.order_id DESC
"""

ORDERS_COUNT_SQL = """
WITH latest AS (
  SELECT * FROM shop_orders ORDER BY order_date DESC NULLS FIRST, order_id DESC LIMIT 10
)
SELECT CAST(COUNT(*) AS BIGINT) AS orders_count
FROM latest l
JOIN customers c ON c.customer_id = l.customer_id
JOIN stores s ON s.store_id = l.store_id
"""

NEXT_ORDER_ID_SQL = """
SELECT CAST(COALESCE(MAX(order_id), 0) + 1 AS BIGINT) AS next_order_id FROM shop_orders
"""

CATEGORY_VALUE_SQL = """
WITH m AS (
  SELECT category_id, COUNT(*) AS n, SUM(price) AS total, COUNT(price) AS priced
  FROM products GROUP BY category_id
)
SELECT c.category_id, c.category_name,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS products_count,
       CAST(COALESCE(m.total, 0) AS DECIMAL(38,2)) AS total_price,
       COALESCE(CAST(m.total AS DOUBLE) / NULLIF(m.priced, 0), 0) AS average_price
FROM categories c LEFT JOIN m ON m.category_id = c.category_id
ORDER BY total_price DESC, c.category_name NULLS LAST, c.category_id
"""

PRODUCTS_BY_PRICE_SQL = """
SELECT p.product_id, p.product_name, p.price, c.category_name, s.shipper_name, w.storage_address
FROM products p
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN shippers s ON s.shipper_id = p.shipper_id
LEFT JOIN storages w ON w.storage_id = p.storage_id
ORDER BY p.price NULLS LAST, p.product_name NULLS LAST, p.product_id
"""

PRODUCTS_ORDERED_LAST_YEAR_SQL = """
SELECT p.product_id, p.product_name, c.category_name, s.shipper_name, w.storage_address
FROM products p
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN shippers s ON s.shipper_id = p.shipper_id
LEFT JOIN storages w ON w.storage_id = p.storage_id
WHERE p.product_id IN (
  SELECT li.product_id FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  WHERE o.order_date BETWEEN DATE '2023-02-28' AND DATE '2024-02-29'
)
ORDER BY p.product_name NULLS LAST, p.product_id
"""

ORDERS_REPORT_SQL = """
SELECT o.order_id, o.order_date, c.surname, s.store_name
FROM shop_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN stores s ON s.store_id = o.store_id
ORDER BY o.order_id
"""
