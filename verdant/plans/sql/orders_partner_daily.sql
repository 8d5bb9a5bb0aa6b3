SELECT CAST(order_date + INTERVAL 604800 SECOND AS DATE) AS day, partner_name, basket_total, referrer,
       count(order_id) AS count_of_order_id, sum(partner_commission) AS sum_of_partner_commission,
       CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total, CAST(avg(basket_total) AS DOUBLE) AS average_of_basket_total,
       sum(profit) AS sum_of_profit, avg(profit) AS avg_profit
FROM mart_orders GROUP BY ALL
