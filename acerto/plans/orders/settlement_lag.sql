-- Uses: order_balances
SELECT marketplace, date_trunc('month', opened_date)::DATE AS month_start,
    count(*) AS order_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (SELECT *, (first_entry_date - opened_date)::INT AS days FROM order_balances)
WHERE status IN ('equal', 'different')
GROUP BY 1, 2
