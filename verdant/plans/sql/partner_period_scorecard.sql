-- 'last 30 days' with today 2027-01-08.
SELECT partner_name, period, count(order_id) AS count_of_order_id, count(DISTINCT user_id) AS count_distinct_user_id,
       CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total, sum(profit) AS sum_of_profit,
       round(100 * sum(profit) / nullif(CAST(sum(basket_total) AS DOUBLE), 0), 2) AS profit_margin
FROM (
    SELECT *,
           CASE WHEN d BETWEEN DATE '2026-12-09' AND DATE '2027-01-07' THEN 'current period'
                WHEN d BETWEEN DATE '2026-11-09' AND DATE '2026-12-08' THEN 'previous period'
                WHEN d BETWEEN DATE '2025-12-09' AND DATE '2026-01-07' THEN 'previous year'
                ELSE 'out of range' END AS period
    FROM (SELECT *, CAST(order_date + INTERVAL 604800 SECOND AS DATE) AS d FROM mart_orders)
)
GROUP BY partner_name, period
