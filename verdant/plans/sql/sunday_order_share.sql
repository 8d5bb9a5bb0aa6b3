SELECT partner_name, count(*) FILTER (WHERE dayofweek(order_date + INTERVAL 604800 SECOND) = 0) AS sunday_orders,
       count(*) AS all_orders,
       round(count(*) FILTER (WHERE dayofweek(order_date + INTERVAL 604800 SECOND) = 0) / CAST(count(*) AS DOUBLE), 4) AS sunday_share
FROM mart_orders GROUP BY partner_name
