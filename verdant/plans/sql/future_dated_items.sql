SELECT item_id, COALESCE(order_date > TIMESTAMP '2027-01-08 00:00:00', false) AS order_date_is_in_future FROM mart_baskets
