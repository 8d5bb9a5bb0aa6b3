SELECT referrer, count(*) AS customers, count(*) FILTER (orders > 1) AS repeat_buyers, count(*) FILTER (orders > 1) / count(*) AS repeat_buyer_rate
FROM (SELECT referrer, row_number() OVER (PARTITION BY user_id ORDER BY order_date, CAST(order_id AS BIGINT)) AS nth,
             count(*) OVER (PARTITION BY user_id) AS orders
      FROM mart_orders)
WHERE nth = 1 GROUP BY referrer
