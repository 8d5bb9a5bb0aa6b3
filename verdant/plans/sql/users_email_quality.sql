SELECT browser, count(DISTINCT email) AS count_distinct_email, count(DISTINCT user_id) AS count_distinct_of_user_id,
       count(user_id) AS count_of_user_id, count(DISTINCT email) - count(DISTINCT user_id) AS diff_emails_to_users
FROM mart_users GROUP BY browser
