-- Final result of the ticket stream: the typed, de-duplicated rows with a whole-number or NULL rating.
SELECT request_id, batch, order_id, request_date, reason,
       CAST(TRY_CAST(trim(feedback_rating) AS DECIMAL(38, 10)) AS BIGINT) AS feedback_rating
FROM raw_requests
WHERE feedback_rating IS NULL
   OR TRY_CAST(trim(feedback_rating) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(feedback_rating) AS DECIMAL(38, 10)))
