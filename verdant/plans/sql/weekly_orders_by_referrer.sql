SELECT week, referrer, CAST((dayofyear(week) + 7 - (dayofweek(week) + 1)) // 7 AS INTEGER) AS week_num,
       count(order_id) AS count_of_order_id, count(DISTINCT user_id) AS count_distinct_user_id
FROM (SELECT *, CAST(CAST(order_date + INTERVAL 604800 SECOND AS DATE) - CAST(dayofweek(order_date + INTERVAL 604800 SECOND) AS INTEGER) AS DATE) AS week
      FROM mart_orders)
GROUP BY week, referrer
