SELECT u.browser, count(DISTINCT u.user_id) AS count_distinct_of_user_id,
       CAST(COALESCE(sum(o.n), 0) AS BIGINT) AS count_distinct_order_id,
       count(*) FILTER (WHERE o.n IS NULL) AS users_without_orders
FROM mart_users u
LEFT JOIN (SELECT user_id, count(DISTINCT order_id) AS n FROM mart_orders GROUP BY user_id) o ON o.user_id = u.user_id
GROUP BY u.browser
