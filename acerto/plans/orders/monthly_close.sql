-- Uses: order_balances
SELECT *, sum(difference) OVER (PARTITION BY marketplace ORDER BY month_start) AS carried_difference
FROM (
    SELECT marketplace,
        date_trunc('month', coalesce(opened_date, first_entry_date))::DATE AS month_start,
        count(*) AS order_count, count(*) FILTER (status = 'equal') AS equal_orders,
        sum(erp_total) AS erp_total, sum(feed_total) AS feed_total, sum(difference) AS difference
    FROM (
        SELECT * FROM order_balances
        UNION ALL
        SELECT * REPLACE ('all' AS marketplace) FROM order_balances
    )
    GROUP BY 1, 2
)
