-- Shift: 2027-01-01 00:00:00 -> 2027-01-08 00:00:00 is 604800 seconds. DuckDB counts Sunday as weekday 0.
SELECT order_id,
       s AS shifted,
       date_trunc('hour', s) AS hour,
       CAST(minute(s) AS INTEGER) AS minute_of_hour,
       CAST(hour(s) AS INTEGER) AS hour_of_day,
       CAST(s AS DATE) AS day,
       CAST(dayofweek(s) + 1 AS INTEGER) AS day_of_week_index,
       CAST(dayofmonth(s) AS INTEGER) AS day_of_month,
       CAST(dayofyear(s) AS INTEGER) AS day_of_year,
       dayname(s) AS day_of_week_name,
       CAST(CAST(s AS DATE) - CAST(dayofweek(s) AS INTEGER) AS DATE) AS week,
       CAST((dayofyear(s) + 7 - (dayofweek(s) + 1)) // 7 AS INTEGER) AS week_num,
       CAST(date_trunc('month', s) AS DATE) AS month,
       CAST(month(s) AS INTEGER) AS month_num,
       monthname(s) AS month_name,
       CAST(date_trunc('quarter', s) AS DATE) AS quarter,
       CAST(quarter(s) AS INTEGER) AS quarter_num,
       'Q' || CAST(quarter(s) AS VARCHAR) AS quarter_name,
       CAST(date_trunc('year', s) AS DATE) AS year,
       dayofweek(s) = 0 AS is_sunday
FROM (SELECT order_id, order_date + INTERVAL 604800 SECOND AS s FROM mart_orders)
