SELECT CAST(CAST(created_date + INTERVAL 604800 SECOND AS DATE) - CAST(dayofweek(created_date + INTERVAL 604800 SECOND) AS INTEGER) AS DATE) AS week,
       browser, count(user_id) AS count_of_user_id
FROM mart_users GROUP BY ALL
