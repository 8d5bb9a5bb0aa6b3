SELECT CAST(created_date + INTERVAL 604800 SECOND AS DATE) AS day, browser, count(user_id) AS count_of_user_id
FROM mart_users GROUP BY ALL
