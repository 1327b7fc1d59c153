-- Uses: order_balances
SELECT marketplace, threshold,
    count(*) FILTER (abs(difference) <= threshold) AS closed_orders,
    count(*) FILTER (abs(difference) > threshold) AS remaining_orders,
    coalesce(sum(-difference) FILTER (difference BETWEEN -threshold AND 0), 0) AS short_amount,
    coalesce(sum(difference) FILTER (difference BETWEEN 0 AND threshold), 0) AS excess_amount
FROM (
    SELECT *, unnest([0.01, 0.05, 1, 10, 50]::DECIMAL(18, 2)[]) AS threshold
    FROM order_balances
    WHERE status = 'different'
)
GROUP BY ALL
