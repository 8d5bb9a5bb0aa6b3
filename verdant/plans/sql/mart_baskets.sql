SELECT * FROM mart_baskets
