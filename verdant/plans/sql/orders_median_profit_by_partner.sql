SELECT partner_name, quantile_cont(profit, 0.5) AS median_profit FROM mart_orders GROUP BY partner_name
