SELECT CAST(date_trunc('month', u.created_date + INTERVAL 604800 SECOND) AS DATE) AS cohort,
       count(DISTINCT u.user_id) AS users,
       count(DISTINCT o.user_id) AS buyers,
       CAST(COALESCE(sum(o.n), 0) AS BIGINT) AS count_distinct_order_id,
       CAST(COALESCE(sum(o.revenue), 0) AS DECIMAL(28, 2)) AS sum_of_basket_total
FROM mart_users u
LEFT JOIN (SELECT user_id, count(DISTINCT order_id) AS n, sum(basket_total) AS revenue FROM mart_orders GROUP BY user_id) o
  ON o.user_id = u.user_id
GROUP BY 1
