SELECT u.user_id, u.email,
       (SELECT count(*) FROM mart_orders o WHERE o.user_id = u.user_id) AS count_of_order_id,
       CAST(coalesce((SELECT sum(basket_total) FROM mart_orders o WHERE o.user_id = u.user_id), 0) AS DECIMAL(28, 2)) AS sum_of_basket_total,
       (SELECT sum(profit) FROM mart_orders o WHERE o.user_id = u.user_id) AS sum_of_profit,
       (SELECT min(order_date) FROM mart_orders o WHERE o.user_id = u.user_id) AS first_order_date,
       (SELECT max(order_date) FROM mart_orders o WHERE o.user_id = u.user_id) AS last_order_date,
       (SELECT count(*) FROM mart_support_requests s WHERE s.user_id = u.user_id) AS count_of_request_id,
       (SELECT avg(feedback_rating) FROM mart_support_requests s WHERE s.user_id = u.user_id) AS average_of_feedback_rating
FROM mart_users u
