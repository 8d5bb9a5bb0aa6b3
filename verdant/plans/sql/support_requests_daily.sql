SELECT CAST(request_date + INTERVAL 604800 SECOND AS DATE) AS day, reason, count(request_id) AS count_of_request_id,
       CAST(sum(feedback_rating) AS BIGINT) AS sum_feedback_rating, count(feedback_rating) AS count_feedback_rating,
       avg(feedback_rating) AS average_of_feedback_rating, count(DISTINCT user_id) AS count_distinct_user_id
FROM mart_support_requests GROUP BY ALL
