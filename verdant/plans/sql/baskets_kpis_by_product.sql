SELECT product_name, count(product_name) AS count_of_product_name, sum(item_profit) AS sum_of_item_profit,
       avg(item_profit) AS average_of_item_profit, CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total,
       CAST(avg(basket_total) AS DOUBLE) AS average_of_basket_total
FROM mart_baskets GROUP BY product_name
