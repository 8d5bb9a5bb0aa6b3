-- 'last 7 days' with today 2027-01-08; a year earlier is 2026-01-08.
SELECT order_id,
       CASE WHEN d BETWEEN DATE '2027-01-01' AND DATE '2027-01-07' THEN 'current period'
            WHEN d BETWEEN DATE '2026-12-25' AND DATE '2026-12-31' THEN 'previous period'
            WHEN d BETWEEN DATE '2026-01-01' AND DATE '2026-01-07' THEN 'previous year'
            ELSE 'out of range' END AS period
FROM (SELECT order_id, CAST(order_date + INTERVAL 604800 SECOND AS DATE) AS d FROM mart_orders)
