SELECT period, referrer, count(order_id) AS count_of_order_id, CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total,
       count(DISTINCT user_id) AS count_distinct_user_id
FROM (
    SELECT *,
           CASE WHEN d BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' THEN 'current period'
                WHEN d BETWEEN DATE '2026-10-31' AND DATE '2026-11-30' THEN 'previous period'
                WHEN d BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' THEN 'previous year'
                ELSE 'out of range' END AS period
    FROM (SELECT *, CAST(order_date + INTERVAL 604800 SECOND AS DATE) AS d FROM mart_orders)
)
GROUP BY period, referrer
