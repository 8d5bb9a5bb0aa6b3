SELECT CAST(date_trunc('month', order_date + INTERVAL 604800 SECOND) AS DATE) AS month, partner_name,
       count(order_id) AS count_of_order_id, CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total,
       sum(profit) AS sum_of_profit,
       round(100 * sum(profit) / nullif(CAST(sum(basket_total) AS DOUBLE), 0), 2) AS profit_margin
FROM mart_orders GROUP BY ALL
