SELECT CAST(date_trunc('month', request_date + INTERVAL 604800 SECOND) AS DATE) AS month, partner_name,
       count(request_id) AS count_of_request_id, avg(feedback_rating) AS average_of_feedback_rating,
       count(*) FILTER (WHERE feedback_rating BETWEEN 1 AND 3) AS low_ratings
FROM mart_support_requests GROUP BY ALL
