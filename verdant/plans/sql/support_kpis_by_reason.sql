SELECT reason, count(DISTINCT request_id) AS count_distinct_request_id, count(request_id) AS count_of_request_id,
       count(DISTINCT reason) AS count_of_reason, avg(feedback_rating) AS average_of_feedback_rating,
       count(DISTINCT user_id) AS count_distinct_user_id,
       round(count(request_id) / nullif(CAST(count(DISTINCT user_id) AS DOUBLE), 0), 2) AS support_tickets_per_customer
FROM mart_support_requests GROUP BY reason
