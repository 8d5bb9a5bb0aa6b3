SELECT * FROM mart_orders
