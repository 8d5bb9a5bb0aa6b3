-- The same metrics computed directly from the ticket mart by shifted month.
SELECT CAST(date_trunc('month', request_date + INTERVAL 604800 SECOND) AS DATE) AS month, reason,
       count(request_id) AS count_of_request_id, avg(feedback_rating) AS average_of_feedback_rating,
       count(DISTINCT user_id) AS count_distinct_user_id
FROM mart_support_requests GROUP BY ALL
