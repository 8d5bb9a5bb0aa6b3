SELECT a.partner_name, a.count_distinct_order_id, a.count_of_order_id, a.sum_of_partner_commission, a.sum_of_basket_total,
       b.sum_distinct_basket_total, a.average_of_basket_total, a.sum_of_profit, a.avg_profit, a.count_distinct_user_id
FROM (
    SELECT partner_name,
           count(DISTINCT order_id) AS count_distinct_order_id,
           count(order_id) AS count_of_order_id,
           sum(partner_commission) AS sum_of_partner_commission,
           CAST(sum(basket_total) AS DECIMAL(28, 2)) AS sum_of_basket_total,
           CAST(avg(basket_total) AS DOUBLE) AS average_of_basket_total,
           sum(profit) AS sum_of_profit,
           avg(profit) AS avg_profit,
           count(DISTINCT user_id) AS count_distinct_user_id
    FROM mart_orders GROUP BY partner_name
) a
JOIN (
    SELECT partner_name, CAST(sum(bt) AS DECIMAL(28, 2)) AS sum_distinct_basket_total
    FROM (SELECT partner_name, order_id, max(basket_total) AS bt FROM mart_orders GROUP BY partner_name, order_id)
    GROUP BY partner_name
) b ON a.partner_name IS NOT DISTINCT FROM b.partner_name
