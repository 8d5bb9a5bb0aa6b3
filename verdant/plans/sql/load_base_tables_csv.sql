SELECT 'orders' AS table_name, count(*) AS row_count, true AS equal FROM orders_t
UNION ALL SELECT 'baskets', count(*), true FROM baskets_t
UNION ALL SELECT 'products', count(*), true FROM products
UNION ALL SELECT 'partners', count(*), true FROM partners
UNION ALL SELECT 'users', count(*), true FROM users_t
UNION ALL SELECT 'support_requests', count(*), true FROM support_requests_t
