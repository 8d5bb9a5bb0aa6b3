, active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', order_date + INTERVAL 604800 SECOND) AS DATE) AS month FROM mart_orders
), firsts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM firsts g WHERE g.cohort = f.cohort) AS cohort_size, count(*) AS active_customers,
       count(*) / (SELECT count(*) FROM firsts g WHERE g.cohort = f.cohort) AS retention_rate
FROM active JOIN firsts f USING (user_id) GROUP BY cohort, month
