-- Prepared base tables and the five marts, as DuckDB CTEs over the raw tables
-- (partners, products, users, order_batches, request_batches). Cut-off
-- 2027-01-01 00:00:00, no thinning. Queries append their final SELECT.
WITH
raw_orders AS (
    SELECT DISTINCT * FROM order_batches
),
kept_orders AS (
    SELECT o.*
    FROM raw_orders o
    WHERE o.order_date < TIMESTAMP '2027-01-01 00:00:00'
      AND EXISTS (
          SELECT 1 FROM users u WHERE u.user_id = o.user_id AND u.created_date < o.order_date
      )
),
numbered_orders AS (
    SELECT row_number() OVER (ORDER BY order_date, batch, order_id) AS new_order_id, *
    FROM kept_orders
),
prices AS (
    SELECT sku, CAST(price_amount AS DECIMAL(18, 2)) AS price FROM products
),
order_elements AS (
    SELECT new_order_id AS order_id,
           UNNEST(ordered_product_skus) AS sku,
           generate_subscripts(ordered_product_skus, 1) AS pos
    FROM numbered_orders
),
order_totals AS (
    SELECT e.order_id, SUM(p.price) AS total
    FROM order_elements e JOIN prices p ON p.sku = e.sku
    GROUP BY e.order_id
),
base_orders AS (
    SELECT n.new_order_id AS order_id,
           n.order_date,
           n.user_id,
           CASE WHEN TRY_CAST(trim(n.partner_id) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(n.partner_id) AS DECIMAL(38, 10)))
                THEN CAST(TRY_CAST(trim(n.partner_id) AS DECIMAL(38, 10)) AS BIGINT) END AS partner_id,
           n.ordered_product_skus,
           n.currency,
           CAST(COALESCE(t.total, 0) AS DECIMAL(18, 2)) AS basket_total,
           n.referrer
    FROM numbered_orders n LEFT JOIN order_totals t ON t.order_id = n.new_order_id
),
orders_t AS (
    SELECT o.order_id, o.order_date, o.user_id, o.partner_id, o.ordered_product_skus, o.currency, o.basket_total,
           CAST(o.basket_total AS DOUBLE) * pa.partner_commission AS profit,
           o.referrer
    FROM base_orders o LEFT JOIN partners pa ON pa.partner_id = o.partner_id
),
basket_rows AS (
    SELECT e.order_id, e.pos, e.sku, p.price AS price_amount
    FROM order_elements e LEFT JOIN prices p ON p.sku = e.sku
    UNION ALL
    SELECT order_id, 0 AS pos, NULL AS sku, NULL AS price_amount
    FROM base_orders
    WHERE ordered_product_skus IS NULL OR len(ordered_product_skus) = 0
),
baskets_t AS (
    SELECT b.order_id,
           row_number() OVER (ORDER BY b.order_id, b.pos) AS basket_item_id,
           CAST(b.sku AS BIGINT) AS ordered_product_skus,
           b.price_amount,
           o.basket_total
    FROM basket_rows b JOIN base_orders o ON o.order_id = b.order_id
),
raw_requests AS (
    SELECT DISTINCT * FROM request_batches
),
support_requests_t AS (
    SELECT row_number() OVER (ORDER BY r.request_date, r.batch, r.request_id) AS request_id,
           r.order_id,
           r.request_date,
           r.reason,
           CASE WHEN TRY_CAST(trim(r.feedback_rating) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(r.feedback_rating) AS DECIMAL(38, 10)))
                THEN CAST(TRY_CAST(trim(r.feedback_rating) AS DECIMAL(38, 10)) AS BIGINT) END AS feedback_rating
    FROM raw_requests r
    WHERE r.request_date < TIMESTAMP '2027-01-01 00:00:00'
      AND EXISTS (
          SELECT 1 FROM base_orders o WHERE o.order_id = r.order_id AND o.order_date < r.request_date
      )
),
users_t AS (
    SELECT DISTINCT user_id, email, created_date, browser,
           CASE WHEN shipping_address IS NOT NULL THEN CAST(to_json(struct_pack(
               street_name := replace(shipping_address.street_name, '''', ''),
               street_number := shipping_address.street_number,
               zip_code := shipping_address.zip_code,
               country := replace(shipping_address.country, '''', ''),
               city := replace(shipping_address.city, '''', '')
           )) AS VARCHAR) END AS shipping_address
    FROM users
),
mart_orders AS (
    SELECT CAST(o.order_id AS VARCHAR) AS order_id,
           o.order_date,
           CAST(o.partner_id AS VARCHAR) AS partner_id,
           pa.partner_name,
           CAST(NULL AS VARCHAR) AS partner_logo,
           pa.partner_commission,
           o.currency,
           o.basket_total,
           o.profit,
           o.referrer,
           CAST(o.user_id AS VARCHAR) AS user_id,
           u.email,
           u.created_date AS user_created_date,
           u.browser,
           json_extract_string(u.shipping_address, '$.city') AS shipping_city,
           json_extract_string(u.shipping_address, '$.country') AS shipping_country
    FROM orders_t o
    LEFT JOIN partners pa ON pa.partner_id = o.partner_id
    LEFT JOIN users_t u ON u.user_id = o.user_id
),
mart_baskets AS (
    SELECT CAST(b.order_id AS VARCHAR) AS order_id,
           CAST(b.basket_item_id AS VARCHAR) AS item_id,
           CAST(b.ordered_product_skus AS VARCHAR) AS sku,
           pr.product_name,
           pr.price_currency AS currency,
           b.price_amount AS item_price,
           b.basket_total,
           o.order_date,
           o.profit,
           CAST(b.price_amount AS DOUBLE) * pa.partner_commission AS item_profit,
           CAST(o.partner_id AS VARCHAR) AS partner_id,
           pa.partner_name,
           pa.partner_commission
    FROM baskets_t b
    LEFT JOIN products pr ON pr.sku = b.ordered_product_skus
    LEFT JOIN orders_t o ON o.order_id = b.order_id
    LEFT JOIN partners pa ON pa.partner_id = o.partner_id
),
mart_support_requests AS (
    SELECT CAST(r.request_id AS VARCHAR) AS request_id,
           CAST(r.order_id AS VARCHAR) AS order_id,
           r.request_date,
           r.reason,
           r.feedback_rating,
           o.order_date,
           o.basket_total,
           o.profit,
           o.referrer,
           CAST(o.partner_id AS VARCHAR) AS partner_id,
           pa.partner_name,
           pa.partner_commission,
           CAST(o.user_id AS VARCHAR) AS user_id,
           u.email,
           u.created_date,
           u.browser
    FROM support_requests_t r
    LEFT JOIN orders_t o ON o.order_id = r.order_id
    LEFT JOIN partners pa ON pa.partner_id = o.partner_id
    LEFT JOIN users_t u ON u.user_id = o.user_id
),
mart_users AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, email, created_date, browser, shipping_address FROM users_t
)
