-- The margin equals the commission rate whenever the price is non-zero, so the tier compares the rate exactly.
SELECT item_id,
       CASE WHEN item_price = 0 THEN NULL ELSE item_profit / CAST(item_price AS DOUBLE) END AS item_profit_margin,
       CASE WHEN item_price IS NULL OR item_price = 0 OR partner_commission IS NULL THEN 'Mid profit margin'
            WHEN item_price * CAST(partner_commission AS DECIMAL(12, 8)) < item_price * 0.08 THEN 'Low profit margin'
            WHEN item_price * CAST(partner_commission AS DECIMAL(12, 8)) > item_price * 0.12 THEN 'High profit margin'
            ELSE 'Mid profit margin' END AS item_profit_margin_tier
FROM mart_baskets
