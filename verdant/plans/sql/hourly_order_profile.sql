SELECT CAST(dayofweek(s) + 1 AS INTEGER) AS day_of_week_index, CAST(hour(s) AS INTEGER) AS hour_of_day,
       any_value(dayname(s)) AS day_of_week_name, count(order_id) AS count_of_order_id,
       CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total
FROM (SELECT *, order_date + INTERVAL 604800 SECOND AS s FROM mart_orders)
GROUP BY 1, 2
