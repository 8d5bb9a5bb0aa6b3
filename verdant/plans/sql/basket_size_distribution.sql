SELECT size, count(*) AS orders FROM (SELECT order_id, count(sku) AS size FROM mart_baskets GROUP BY order_id) GROUP BY size
