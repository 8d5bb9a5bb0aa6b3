SELECT CAST(date_trunc('month', order_date + INTERVAL 604800 SECOND) AS DATE) AS month, product_name,
       count(sku) AS units, CAST(sum(item_price) AS DECIMAL(28, 2)) AS item_revenue, sum(item_profit) AS sum_of_item_profit
FROM mart_baskets GROUP BY ALL
