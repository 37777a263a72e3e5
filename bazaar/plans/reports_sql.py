"""Reference SQL (DuckDB dialect) for the report jobs, used to test them.

Each constant is one self-contained query over the raw exports registered as
views under their own names (``market_orders``, ``order_items``, ...). The SQL
is written the straightforward relational way, with a real calendar table and
real calendar joins, so it checks the Spark jobs' shortcuts rather than
repeating them. Only jobs whose result is fully determined by the data have
an entry. Calendars use the default range 2016-01-01 to 2020-12-31.
"""

from __future__ import annotations

_TS = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']"

SILVER_CTES = f"""
s_orders AS (
  SELECT order_id, customer_id, order_status,
    strptime(order_purchase_timestamp, {_TS}) AS order_purchase_timestamp,
    strptime(order_approved_at, {_TS}) AS order_approved_at,
    strptime(order_delivered_carrier_date, {_TS}) AS order_delivered_carrier_date,
    strptime(order_delivered_customer_date, {_TS}) AS order_delivered_customer_date,
    strptime(order_estimated_delivery_date, {_TS}) AS order_estimated_delivery_date
  FROM market_orders),
s_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    strptime(shipping_limit_date, {_TS}) AS shipping_limit_date,
    CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
  FROM order_items),
s_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
    CAST(payment_value AS DECIMAL(18,2)) AS payment_value
  FROM order_payments),
s_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
    strptime(review_creation_date, {_TS}) AS review_creation_date,
    strptime(review_answer_timestamp, {_TS}) AS review_answer_timestamp
  FROM order_reviews),
s_products AS (
  SELECT product_id, product_category_name,
    CAST(round_even(product_name_lenght, 0) AS INTEGER) AS product_name_length,
    CAST(round_even(product_description_lenght, 0) AS INTEGER) AS product_description_length,
    CAST(round_even(product_photos_qty, 0) AS INTEGER) AS product_photos_qty,
    CAST(round_even(product_weight_g, 0) AS INTEGER) AS product_weight_g,
    CAST(round_even(product_length_cm, 0) AS INTEGER) AS product_length_cm,
    CAST(round_even(product_height_cm, 0) AS INTEGER) AS product_height_cm,
    CAST(round_even(product_width_cm, 0) AS INTEGER) AS product_width_cm
  FROM products),
cal AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) AS t(d))
"""

def _q(body: str) -> str:
    return "WITH " + SILVER_CTES + body


SILVER_ORDERS = _q("SELECT * FROM s_orders")
SILVER_ORDER_ITEMS = _q("SELECT * FROM s_items")
SILVER_ORDER_PAYMENTS = _q("SELECT * FROM s_payments")
SILVER_ORDER_REVIEWS = _q("SELECT * FROM s_reviews")
SILVER_PRODUCTS = _q("SELECT * FROM s_products")
SILVER_CUSTOMERS = "SELECT * FROM customers"
SILVER_SELLERS = "SELECT * FROM sellers"
SILVER_GEOLOCATION = "SELECT * FROM geolocation"
SILVER_CATEGORY_TRANSLATION = "SELECT * FROM product_category_name_translation"

PRIMARY_KEY_VIOLATIONS = """
SELECT 'market_orders' AS table_name, order_id AS key_value, COUNT(*) AS row_count
  FROM market_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'customers', customer_id, COUNT(*) FROM customers
  GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products', product_id, COUNT(*) FROM products
  GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'sellers', seller_id, COUNT(*) FROM sellers
  GROUP BY seller_id HAVING seller_id IS NULL OR COUNT(*) > 1
"""

ORDERS_WITHOUT_PAYMENT = _q("""
SELECT o.* FROM s_orders o
WHERE NOT EXISTS (SELECT 1 FROM s_payments p WHERE p.order_id = o.order_id)""")

EARLY_REVIEWS = _q("""
SELECT r.review_id, r.order_id, r.review_creation_date, r.review_comment_message,
  o.order_purchase_timestamp
FROM s_reviews r JOIN s_orders o ON r.order_id = o.order_id
WHERE CAST(r.review_creation_date AS DATE) < CAST(o.order_purchase_timestamp AS DATE)""")

GEOLOCATION_PREFIX_CENTROIDS = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, COUNT(*) AS sample_count,
  AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
FROM geolocation GROUP BY 1"""

PAYMENT_RECONCILIATION = _q("""
, lt AS (SELECT order_id, SUM(price + freight_value) AS v FROM s_items GROUP BY 1),
pt AS (SELECT order_id, SUM(payment_value) AS v FROM s_payments GROUP BY 1),
t AS (
  SELECT o.order_id, o.order_status, COALESCE(lt.v, 0) AS lines_total,
    COALESCE(pt.v, 0) AS payments_total
  FROM s_orders o LEFT JOIN lt ON lt.order_id = o.order_id LEFT JOIN pt ON pt.order_id = o.order_id)
SELECT *, payments_total - lines_total AS difference FROM t WHERE payments_total <> lines_total""")

REVIEW_RESPONSE_TIME = _q("""
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month, COUNT(*) AS answered_reviews,
  AVG(epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0 AS avg_answer_hours,
  MAX(epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0 AS max_answer_hours
FROM s_reviews
WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL GROUP BY 1""")

ORDER_STATUS_COUNTS = """
SELECT order_status, COUNT(*) AS orders_count,
  CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM market_orders) AS order_share
FROM market_orders GROUP BY 1"""

LATE_DELIVERY_ORDERS = _q("""
SELECT o.order_id, c.customer_state, CAST(o.order_estimated_delivery_date AS DATE) AS estimated_date,
  CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
  CAST(datediff('day', CAST(o.order_estimated_delivery_date AS DATE),
    CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
FROM s_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL
  AND CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)""")

DAILY_ORDER_BACKLOG = _q("""
, o AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a,
    CAST(order_delivered_carrier_date AS DATE) AS c, CAST(order_estimated_delivery_date AS DATE) AS e,
    CAST(order_delivered_customer_date AS DATE) AS d
  FROM s_orders WHERE order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
b AS (
  SELECT date_key, full_date, p IS NOT NULL AS open, COALESCE(c <= full_date, FALSE) AS carried,
    COALESCE(a <= full_date, FALSE) AS approved, COALESCE(e < full_date, FALSE) AS overdue
  FROM cal LEFT JOIN o ON p <= full_date AND (d IS NULL OR d > full_date))
SELECT date_key, full_date, COUNT(*) FILTER (open AND NOT carried AND NOT approved) AS awaiting_approval,
  COUNT(*) FILTER (open AND NOT carried AND approved) AS awaiting_carrier,
  COUNT(*) FILTER (open AND carried) AS in_transit, COUNT(*) FILTER (open) AS open_orders,
  COUNT(*) FILTER (open AND overdue) AS overdue_orders
FROM b GROUP BY 1, 2""")

LATE_DELIVERY_CAUSES = _q("""
, late AS (
  SELECT order_id, CAST(order_delivered_carrier_date AS DATE) AS carried,
    datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days
  FROM s_orders WHERE order_status = 'delivered'),
x AS (
  SELECT seller_id, days, carried, datediff('day', CAST(MAX(shipping_limit_date) AS DATE), carried) AS handover
  FROM late JOIN s_items USING (order_id) WHERE days > 0 AND seller_id IS NOT NULL
  GROUP BY order_id, seller_id, days, carried)
SELECT seller_id, COUNT(*) AS late_orders, COUNT(*) FILTER (handover >= days) AS caused_by_seller,
  COUNT(*) FILTER (handover <= 0) AS caused_by_carrier,
  COUNT(*) FILTER (handover > 0 AND handover < days) AS caused_by_both,
  COUNT(*) FILTER (carried IS NULL) AS cause_unknown
FROM x GROUP BY 1""")

REVENUE_CHANGE_BY_SEGMENT = _q("""
, l AS (
  SELECT CAST(date_trunc('month', p.full_date) AS DATE) AS month, i.price,
    COALESCE(t.product_category_name_english, 'unknown') AS category,
    COALESCE(c.customer_state, 'unknown') AS customer_state, COALESCE(s.seller_state, 'unknown') AS seller_state
  FROM s_items i JOIN s_orders o USING (order_id)
  JOIN cal p ON p.full_date = CAST(o.order_purchase_timestamp AS DATE)
  JOIN cal q ON q.full_date = CAST(i.shipping_limit_date AS DATE)
  LEFT JOIN products r ON r.product_id = i.product_id
  LEFT JOIN product_category_name_translation t ON t.product_category_name = r.product_category_name
  LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = i.seller_id),
g AS (
  SELECT month, category, customer_state, seller_state, SUM(price) AS v, COUNT(*) AS n
  FROM l GROUP BY month, CUBE (category, customer_state, seller_state)),
h AS (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM g)
SELECT COALESCE(g.month, h.month) AS month, COALESCE(g.category, h.category) AS category,
  COALESCE(g.customer_state, h.customer_state) AS customer_state, COALESCE(g.seller_state, h.seller_state) AS seller_state,
  COALESCE(g.v, 0) AS gross_revenue, COALESCE(h.v, 0) AS previous_revenue,
  COALESCE(g.v, 0) - COALESCE(h.v, 0) AS revenue_change, COALESCE(g.n, 0) AS lines_count,
  COALESCE(h.n, 0) AS previous_lines
FROM g FULL JOIN h ON g.month = h.month AND g.category IS NOT DISTINCT FROM h.category
  AND g.customer_state IS NOT DISTINCT FROM h.customer_state AND g.seller_state IS NOT DISTINCT FROM h.seller_state
WHERE COALESCE(g.month, h.month) BETWEEN DATE '2016-02-01' AND DATE '2020-12-31'""")

REPEAT_RATE_BY_FIRST_ORDER = _q("""
, o AS (
  SELECT c.customer_unique_id AS person, c.customer_state, o.*, CAST(order_purchase_timestamp AS DATE) AS day,
    row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS place
  FROM s_orders o JOIN customers c USING (customer_id)),
f AS (
  SELECT *, EXISTS (SELECT 1 FROM o n WHERE n.person = o.person AND n.place > 1
                    AND datediff('day', o.day, n.day) <= 180) AS repeats
  FROM o WHERE place = 1 AND datediff('day', day, (SELECT MAX(day) FROM o)) >= 180),
v AS (
  SELECT person, repeats, 'delivery_status' AS factor, CASE
    WHEN order_status <> 'delivered' OR order_delivered_customer_date IS NULL THEN 'unknown'
    WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 'late'
    ELSE 'on_time' END AS value FROM f
  UNION ALL SELECT person, repeats, 'customer_state', customer_state FROM f
  UNION ALL SELECT DISTINCT person, repeats, 'review_score', COALESCE(CAST(r.review_score AS VARCHAR), 'none')
    FROM f LEFT JOIN order_reviews r USING (order_id)
  UNION ALL SELECT DISTINCT person, repeats, 'payment_type', COALESCE(p.payment_type, 'none')
    FROM f LEFT JOIN order_payments p USING (order_id)
  UNION ALL SELECT DISTINCT person, repeats, 'category', CASE WHEN i.order_id IS NULL THEN 'none'
      ELSE COALESCE(t.product_category_name_english, 'unknown') END
    FROM f LEFT JOIN order_items i USING (order_id) LEFT JOIN products r USING (product_id)
    LEFT JOIN product_category_name_translation t USING (product_category_name))
SELECT factor, value, COUNT(*) AS persons, COUNT(*) FILTER (repeats) AS repeat_persons,
  CAST(COUNT(*) FILTER (repeats) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM v GROUP BY 1, 2""")
