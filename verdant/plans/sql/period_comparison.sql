-- 'last 30 days' with today 2027-01-08: current 2026-12-09 .. 2027-01-07, previous 2026-11-09 .. 2026-12-08.
SELECT partner_name,
       CAST(COALESCE(sum(basket_total) FILTER (WHERE cur), 0) AS DECIMAL(28, 2)) AS current_revenue,
       CAST(COALESCE(sum(basket_total) FILTER (WHERE prev), 0) AS DECIMAL(28, 2)) AS previous_revenue,
       CAST(COALESCE(sum(basket_total) FILTER (WHERE cur), 0) - COALESCE(sum(basket_total) FILTER (WHERE prev), 0) AS DECIMAL(29, 2)) AS revenue_change,
       count(*) FILTER (WHERE cur) AS current_orders,
       count(*) FILTER (WHERE prev) AS previous_orders
FROM (SELECT *, d BETWEEN DATE '2026-12-09' AND DATE '2027-01-07' AS cur, d BETWEEN DATE '2026-11-09' AND DATE '2026-12-08' AS prev
      FROM (SELECT *, CAST(order_date + INTERVAL 604800 SECOND AS DATE) AS d FROM mart_orders))
WHERE cur OR prev
GROUP BY partner_name
