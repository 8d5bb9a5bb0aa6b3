SELECT table_name, latest, COALESCE(CAST(latest AS DATE) = DATE '2026-12-31', false) AS reaches_cutoff, rows_after,
       CAST(CAST(latest AS DATE) + 1 AS TIMESTAMP) AS anchor
FROM (
    SELECT 'users' AS table_name, max(created_date) FILTER (WHERE created_date < TIMESTAMP '2027-01-01') AS latest,
           count(*) FILTER (WHERE created_date >= TIMESTAMP '2027-01-01') AS rows_after FROM users
    UNION ALL
    SELECT 'order_batches', max(order_date) FILTER (WHERE order_date < TIMESTAMP '2027-01-01'),
           count(*) FILTER (WHERE order_date >= TIMESTAMP '2027-01-01') FROM order_batches
    UNION ALL
    SELECT 'request_batches', max(request_date) FILTER (WHERE request_date < TIMESTAMP '2027-01-01'),
           count(*) FILTER (WHERE request_date >= TIMESTAMP '2027-01-01') FROM request_batches
)
