, bought AS (
    SELECT DISTINCT order_id, unnest(ordered_product_skus) AS sku FROM orders_t
), contained AS (SELECT * FROM bought WHERE sku IS NOT NULL),
single AS (SELECT sku, count(*) AS orders FROM contained GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, any_value(pa.product_name) AS product_a, any_value(pb.product_name) AS product_b,
       any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b, count(*) AS orders_together,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM contained) AS DOUBLE) / (any_value(sa.orders) * any_value(sb.orders)) AS lift
FROM contained a JOIN contained b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN single sa ON sa.sku = a.sku JOIN single sb ON sb.sku = b.sku
LEFT JOIN products pa ON pa.sku = a.sku LEFT JOIN products pb ON pb.sku = b.sku
GROUP BY a.sku, b.sku
