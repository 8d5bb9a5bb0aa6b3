SELECT 'partner_name' AS selected_dim, partner_name AS dim_value, count(order_id) AS count_of_order_id,
       CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total
FROM mart_orders GROUP BY partner_name
