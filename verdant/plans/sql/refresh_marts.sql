SELECT 'mart_orders' AS mart, count(*) AS row_count FROM mart_orders
UNION ALL SELECT 'mart_orders_no_preagg', count(*) FROM mart_orders
UNION ALL SELECT 'mart_baskets', count(*) FROM mart_baskets
UNION ALL SELECT 'mart_support_requests', count(*) FROM mart_support_requests
UNION ALL SELECT 'mart_users', count(*) FROM mart_users
