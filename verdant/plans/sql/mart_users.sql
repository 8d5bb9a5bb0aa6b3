SELECT * FROM mart_users
