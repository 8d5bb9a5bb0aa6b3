SELECT 'order_repeated' AS rule, (SELECT count(*) FROM order_batches) - (SELECT count(*) FROM raw_orders) AS violations
UNION ALL SELECT 'order_unknown_user', count(*) FROM raw_orders o WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = o.user_id)
UNION ALL SELECT 'order_not_after_signup', count(*) FROM raw_orders o
          WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = o.user_id AND u.created_date >= o.order_date)
UNION ALL SELECT 'order_at_or_after_cutoff', count(*) FROM raw_orders WHERE order_date >= TIMESTAMP '2027-01-01'
UNION ALL SELECT 'order_bad_partner_id', count(*) FROM raw_orders
          WHERE partner_id IS NOT NULL
            AND COALESCE(TRY_CAST(trim(partner_id) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(partner_id) AS DECIMAL(38, 10))), false) = false
UNION ALL SELECT 'ticket_repeated', (SELECT count(*) FROM request_batches) - (SELECT count(*) FROM raw_requests)
UNION ALL SELECT 'ticket_unknown_order', count(*) FROM raw_requests r WHERE NOT EXISTS (SELECT 1 FROM base_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'ticket_not_after_order', count(*) FROM raw_requests r
          WHERE EXISTS (SELECT 1 FROM base_orders o WHERE o.order_id = r.order_id AND r.request_date <= o.order_date)
UNION ALL SELECT 'ticket_at_or_after_cutoff', count(*) FROM raw_requests WHERE request_date >= TIMESTAMP '2027-01-01'
UNION ALL SELECT 'ticket_bad_rating', count(*) FROM raw_requests
          WHERE feedback_rating IS NOT NULL
            AND COALESCE(TRY_CAST(trim(feedback_rating) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(feedback_rating) AS DECIMAL(38, 10))), false) = false
