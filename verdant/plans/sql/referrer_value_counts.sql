SELECT referrer, order_count, CAST(row_number() OVER (ORDER BY order_count DESC, referrer) AS INTEGER) AS frequency_rank
FROM (SELECT referrer, count(*) AS order_count FROM mart_orders WHERE referrer IS NOT NULL GROUP BY referrer)
