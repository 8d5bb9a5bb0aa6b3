SELECT o.partner_name, o.count_of_order_id, o.sum_of_basket_total,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS count_of_request_id,
       CAST(COALESCE(t.ticketed, 0) AS BIGINT) AS ticketed_orders,
       round(1000 * COALESCE(t.n, 0) / CAST(o.count_of_order_id AS DOUBLE), 2) AS tickets_per_1000_orders,
       t.rating AS average_of_feedback_rating
FROM (SELECT partner_name, count(order_id) AS count_of_order_id, CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total
      FROM mart_orders GROUP BY partner_name) o
LEFT JOIN (SELECT partner_name, count(request_id) AS n, count(DISTINCT order_id) AS ticketed, avg(feedback_rating) AS rating
           FROM mart_support_requests GROUP BY partner_name) t
  ON o.partner_name IS NOT DISTINCT FROM t.partner_name
