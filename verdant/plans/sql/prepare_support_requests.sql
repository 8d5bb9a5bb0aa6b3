SELECT request_id, order_id, request_date, reason, feedback_rating FROM support_requests_t
