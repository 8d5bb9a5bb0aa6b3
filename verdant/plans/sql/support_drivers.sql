SELECT d.dimension, d.value, count(*) AS count_of_order_id, count(t.order_id) AS ticketed_orders,
       CAST(coalesce(sum(t.tickets), 0) AS BIGINT) AS count_of_request_id,
       round(1000.0 * coalesce(sum(t.tickets), 0) / count(*), 2) AS tickets_per_1000_orders,
       sum(t.stars) / nullif(sum(t.rated), 0) AS average_of_feedback_rating
FROM (SELECT DISTINCT order_id, 'product_name' AS dimension, product_name AS value FROM mart_baskets
      UNION ALL SELECT order_id, 'partner_name', partner_name FROM mart_orders
      UNION ALL SELECT order_id, 'referrer', referrer FROM mart_orders
      UNION ALL SELECT order_id, 'browser', browser FROM mart_orders
      UNION ALL SELECT order_id, 'shipping_country', shipping_country FROM mart_orders) d
LEFT JOIN (SELECT order_id, count(*) AS tickets, sum(feedback_rating) AS stars, count(feedback_rating) AS rated
           FROM mart_support_requests GROUP BY order_id) t ON d.order_id = t.order_id
GROUP BY d.dimension, d.value
