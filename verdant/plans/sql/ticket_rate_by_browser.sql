SELECT browser, count(request_id) AS count_of_request_id, count(DISTINCT user_id) AS count_distinct_user_id,
       round(count(request_id) / nullif(CAST(count(DISTINCT user_id) AS DOUBLE), 0), 2) AS support_tickets_per_customer,
       avg(feedback_rating) AS average_of_feedback_rating
FROM mart_support_requests GROUP BY browser
