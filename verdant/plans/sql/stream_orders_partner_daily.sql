-- Final result of the orders stream: distinct raw orders by a known user after sign-up and before the cut-off,
-- per raw order day and partner id, with unthinned basket totals.
SELECT CAST(o.order_date AS DATE) AS day, o.partner_id, count(*) AS count_of_order_id,
       CAST(sum(o.basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total
FROM base_orders o
GROUP BY ALL
