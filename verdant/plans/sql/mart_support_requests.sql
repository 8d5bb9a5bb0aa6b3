SELECT * FROM mart_support_requests
