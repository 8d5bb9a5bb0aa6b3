SELECT user_id, 'mailto:' || email AS email_link FROM mart_users
