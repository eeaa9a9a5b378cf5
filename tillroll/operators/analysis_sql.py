"""Reference SQL stating what the analysis jobs return."""

SALES_CTE = """
WITH lines AS (SELECT DISTINCT item_id, quantity, product_id, order_id FROM order_items),
sales AS (
    SELECT l.* FROM lines l
    WHERE l.order_id IN (SELECT order_id FROM shop_orders) AND l.product_id IN (SELECT product_id FROM products)
)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_CTE + """
, bought AS (SELECT DISTINCT order_id, product_id FROM sales),
each_one AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       max(x.n) AS orders_a, max(y.n) AS orders_b
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each_one x ON x.product_id = a.product_id JOIN each_one y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

PRODUCT_ABC_CLASSES_SQL = SALES_CTE + """
, totals AS (
    SELECT p.product_id, CAST(coalesce(sum(s.quantity * p.price), 0) AS DECIMAL(38,2)) AS total_amount
    FROM products p LEFT JOIN sales s ON s.product_id = p.product_id GROUP BY p.product_id
),
ranked AS (
    SELECT product_id, total_amount,
           coalesce(sum(total_amount) OVER (ORDER BY total_amount DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS amount_before,
           sum(total_amount) OVER () AS amount_all
    FROM totals WHERE total_amount > 0
)
SELECT product_id, total_amount, CAST(amount_before AS DECIMAL(38,2)) AS amount_before,
       CASE WHEN amount_before * 100 < amount_all * 80 THEN 'A' WHEN amount_before * 100 < amount_all * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
UNION ALL
SELECT product_id, total_amount, NULL, 'C' FROM totals WHERE total_amount <= 0
"""

DUPLICATE_CUSTOMERS_SQL = r"""
WITH digits AS (
    SELECT customer_id, surname, regexp_replace(regexp_extract(customers_phone, '^\P{L}*'), '[^0-9]', '', 'g') AS d FROM customers
),
numbers AS (
    SELECT customer_id, surname, CASE WHEN regexp_full_match(d, '[78][0-9]{10}') THEN substr(d, 2) ELSE d END AS phone_number
    FROM digits WHERE d <> ''
),
shared AS (
    SELECT *, count(*) OVER (PARTITION BY phone_number) AS customers_sharing, min(customer_id) OVER (PARTITION BY phone_number) AS first_customer_id
    FROM numbers
)
SELECT customer_id, surname, phone_number, customers_sharing, first_customer_id FROM shared WHERE customers_sharing > 1
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH lines AS (SELECT DISTINCT item_id, quantity, product_id, order_id FROM order_items),
orders AS (
    SELECT * FROM shop_orders WHERE order_date <= DATE '2024-02-29' AND customer_id IN (SELECT customer_id FROM customers)
),
amounts AS (
    SELECT o.customer_id, sum(l.quantity * p.price) AS amount
    FROM orders o JOIN lines l USING (order_id) JOIN products p USING (product_id) GROUP BY o.customer_id
),
measures AS (
    SELECT o.customer_id, CAST(DATE '2024-02-29' - max(o.order_date) AS INT) AS recency_days, count(*) AS orders_count,
           CAST(coalesce(max(a.amount), 0) AS DECIMAL(38,2)) AS total_amount
    FROM orders o LEFT JOIN amounts a USING (customer_id) GROUP BY o.customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT) AS amount_score
FROM measures
"""

CUSTOMER_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM shop_orders
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort_month, c.month) AS INT) AS months_later,
       count(*) AS active_customers, max(s.n) AS cohort_size
FROM cohorts c JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS n FROM cohorts GROUP BY 1) s ON s.cohort_month = c.cohort_month
GROUP BY ALL
"""

SALES_AT_PAST_PRICES_SQL = SALES_CTE + r"""
, stripped AS (
    SELECT *, [regexp_replace(x, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') FOR x IN [product_name, price, category_id, shipper_id, storage_id]] AS v
    FROM (SELECT DISTINCT * FROM product_changes) WHERE op = 'update' AND product_id IN (SELECT product_id FROM products)
),
edits AS (
    SELECT seq, product_id, changed_at, CAST(v[2] AS DECIMAL(12,2)) AS price FROM stripped
    WHERE v[1] <> '' AND (price IS NULL OR regexp_full_match(v[2], '-?[0-9]{1,10}(\.[0-9]{1,2})?'))
      AND (category_id IS NULL OR regexp_full_match(v[3], '[0-9]+') AND try_cast(v[3] AS BIGINT) IS NOT NULL)
      AND (shipper_id IS NULL OR regexp_full_match(v[4], '[0-9]+') AND try_cast(v[4] AS BIGINT) IS NOT NULL)
      AND (storage_id IS NULL OR regexp_full_match(v[5], '[0-9]+') AND try_cast(v[5] AS BIGINT) IS NOT NULL)
),
daily AS (
    SELECT product_id, CAST(changed_at AS DATE) AS since, price FROM edits
    QUALIFY row_number() OVER (PARTITION BY product_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, seq DESC) = 1
),
history AS (SELECT product_id, since, lead(since) OVER (PARTITION BY product_id ORDER BY since) AS next, price FROM daily)
SELECT s.product_id, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(s.quantity * CASE WHEN h.product_id IS NULL THEN p.price ELSE h.price END), 0) AS DECIMAL(38,2)) AS amount_then,
       CAST(coalesce(sum(s.quantity * CASE WHEN n.product_id IS NULL THEN p.price ELSE n.price END), 0) AS DECIMAL(38,2)) AS amount_now
FROM sales s JOIN products p ON p.product_id = s.product_id JOIN shop_orders o ON o.order_id = s.order_id
LEFT JOIN history h ON h.product_id = s.product_id AND o.order_date >= h.since AND (h.next IS NULL OR o.order_date < h.next)
LEFT JOIN history n ON n.product_id = s.product_id AND n.next IS NULL
GROUP BY s.product_id
"""

SALES_MART_SQL = """
WITH lines AS (SELECT DISTINCT item_id, quantity, product_id, order_id FROM order_items)
SELECT l.item_id, l.order_id, o.order_date, o.customer_id, c.surname, o.store_id, s.store_name, l.product_id, p.product_name,
       k.category_name, h.shipper_name, g.storage_address, l.quantity, p.price, CAST(l.quantity * p.price AS DECIMAL(38,2)) AS amount
FROM lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories k ON k.category_id = p.category_id
LEFT JOIN shippers h ON h.shipper_id = p.shipper_id LEFT JOIN storages g ON g.storage_id = p.storage_id
"""
