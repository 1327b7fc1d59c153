-- Uses: order_balances
SELECT marketplace, order_key, erp_total, feed_total, difference,
    CASE WHEN feed_total <= 0 THEN 'no_sale'
        WHEN difference BETWEEN -0.05 AND 0.05 THEN 'rounding'
        WHEN erp_total = 2 * feed_total THEN 'erp_doubled'
        WHEN erp_total > 0 AND feed_total % nullif(erp_total, 0) = 0 THEN 'feed_multiplied'
        WHEN freight = 0 AND difference > 0 THEN 'freight_missing'
        WHEN difference > 0 THEN 'erp_lower'
        ELSE 'feed_lower' END AS cause,
    row_number() OVER (PARTITION BY marketplace ORDER BY abs(difference) DESC, order_key)
        AS priority
FROM order_balances
WHERE status = 'different'
