SELECT 'users_daily_by_browser' AS rollup_name, count(*) AS row_count
FROM (SELECT DISTINCT CAST(created_date + INTERVAL 604800 SECOND AS DATE), browser FROM mart_users)
UNION ALL
SELECT 'support_requests_daily', count(*)
FROM (SELECT DISTINCT CAST(request_date + INTERVAL 604800 SECOND AS DATE), reason FROM mart_support_requests)
UNION ALL
SELECT 'orders_partner_daily', count(*)
FROM (SELECT DISTINCT CAST(order_date + INTERVAL 604800 SECOND AS DATE), partner_name, basket_total, referrer FROM mart_orders)
UNION ALL
SELECT 'baskets_product_partner_daily', count(*)
FROM (SELECT DISTINCT CAST(order_date + INTERVAL 604800 SECOND AS DATE), product_name, partner_name FROM mart_baskets)
