-- The same figures computed directly from the basket mart by shifted month, product and partner.
SELECT CAST(date_trunc('month', order_date + INTERVAL 604800 SECOND) AS DATE) AS month, product_name, partner_name,
       count(product_name) AS count_of_product_name, sum(item_profit) AS sum_of_item_profit,
       CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total
FROM mart_baskets GROUP BY ALL
