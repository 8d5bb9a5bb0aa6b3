-- Distinct raw order rows whose partner id is NULL or a whole number, with the id read as an integer.
SELECT order_id, batch, user_id, order_date, ordered_product_skus, currency,
       CAST(TRY_CAST(trim(partner_id) AS DECIMAL(38, 10)) AS BIGINT) AS partner_id,
       referrer
FROM raw_orders
WHERE partner_id IS NULL
   OR TRY_CAST(trim(partner_id) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(partner_id) AS DECIMAL(38, 10)))
