SELECT ordered_product_skus, count(*) AS order_count FROM orders_t WHERE ordered_product_skus IS NOT NULL GROUP BY ordered_product_skus
