SELECT 'orders' AS table_name, count(*) AS rows_written FROM orders_t
UNION ALL SELECT 'baskets', count(*) FROM baskets_t
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'partners', count(*) FROM partners
UNION ALL SELECT 'users', count(*) FROM users_t
UNION ALL SELECT 'support_requests', count(*) FROM support_requests_t
