SELECT a.reason, a.count_of_request_id, a.count_distinct_order_id, b.sum_distinct_basket_total
FROM (SELECT reason, count(request_id) AS count_of_request_id, count(DISTINCT order_id) AS count_distinct_order_id
      FROM mart_support_requests GROUP BY reason) a
JOIN (SELECT reason, CAST(sum(bt) AS DECIMAL(28, 2)) AS sum_distinct_basket_total
      FROM (SELECT reason, order_id, max(basket_total) AS bt FROM mart_support_requests GROUP BY reason, order_id)
      GROUP BY reason) b
  ON a.reason IS NOT DISTINCT FROM b.reason
