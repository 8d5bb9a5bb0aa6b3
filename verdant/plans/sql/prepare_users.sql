SELECT user_id, email, created_date, browser, shipping_address FROM users_t
