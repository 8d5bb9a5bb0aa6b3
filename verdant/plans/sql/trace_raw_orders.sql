-- What became of every raw order, and its number among the prepared ones.
, deliveries AS (
    SELECT batch, order_id, any_value(user_id) AS user_id, any_value(order_date) AS order_date, count(*) AS copies
    FROM order_batches GROUP BY batch, order_id
), accounts AS (SELECT user_id, min(created_date) AS created_date FROM users GROUP BY user_id
), judged AS (
    SELECT d.*, CASE WHEN a.user_id IS NULL THEN 'unknown user'
                     WHEN d.order_date <= a.created_date THEN 'not after sign-up'
                     WHEN d.order_date >= TIMESTAMP '2027-01-01' THEN 'at or after cut-off'
                     ELSE 'kept' END AS outcome
    FROM deliveries d LEFT JOIN accounts a USING (user_id)
)
SELECT batch, order_id, copies, outcome,
       CASE WHEN outcome = 'kept' THEN row_number() OVER (PARTITION BY outcome ORDER BY order_date, batch, order_id) END AS prepared_order_id
FROM judged
