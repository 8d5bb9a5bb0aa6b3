SELECT quarter, partner_name, CAST(revenue AS DECIMAL(28, 2)) AS sum_of_basket_total,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY quarter) AS DOUBLE), 0) AS revenue_share
FROM (SELECT CAST(date_trunc('quarter', order_date + INTERVAL 604800 SECOND) AS DATE) AS quarter, partner_name, sum(basket_total) AS revenue
      FROM mart_orders GROUP BY ALL)
