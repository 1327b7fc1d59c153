-- Uses: order_balances
SELECT marketplace, status,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        ELSE '0-30' END AS age_band,
    count(*) AS order_count,
    sum(greatest(erp_total - feed_total, 0)) AS short_amount,
    sum(greatest(feed_total - erp_total, 0)) AS excess_amount,
    max(age)::INT AS oldest_days
FROM (
    SELECT *, DATE '2020-07-15' - coalesce(opened_date, first_entry_date) AS age
    FROM order_balances
    WHERE status <> 'equal'
)
GROUP BY 1, 2, 3
