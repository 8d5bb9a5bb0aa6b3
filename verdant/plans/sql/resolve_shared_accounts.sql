, named AS (SELECT user_id, coalesce(nullif(lower(trim(email, ' ')), ''), 'account ' || user_id) AS email FROM users_t)
SELECT user_id, min(user_id) OVER (PARTITION BY email) AS customer_id, count(*) OVER (PARTITION BY email) AS accounts FROM named
