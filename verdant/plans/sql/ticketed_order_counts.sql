SELECT order_id, ticket_count,
       CAST(row_number() OVER (ORDER BY ticket_count DESC, CAST(order_id AS BIGINT)) AS INTEGER) AS frequency_rank
FROM (SELECT order_id, count(*) AS ticket_count FROM mart_support_requests GROUP BY order_id)
