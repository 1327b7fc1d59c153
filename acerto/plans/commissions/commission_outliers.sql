-- Uses: order_commissions
WITH orders AS (
    SELECT marketplace, feed_key, date_trunc('month', first_entry_date)::DATE AS month_start,
        rate::DECIMAL(24, 4) AS rate
    FROM order_commissions
),
medians AS (
    SELECT marketplace, month_start, list_sort(list(rate))[(count(*) + 1) // 2] AS median_rate
    FROM orders
    GROUP BY 1, 2
),
distances AS (
    SELECT *, abs(rate - median_rate) AS distance
    FROM orders JOIN medians USING (marketplace, month_start)
),
spreads AS (
    SELECT marketplace, month_start, list_sort(list(distance))[(count(*) + 1) // 2] AS spread
    FROM distances
    GROUP BY 1, 2
)
SELECT marketplace, feed_key, month_start, rate::DOUBLE AS rate,
    median_rate::DOUBLE AS median_rate, spread::DOUBLE AS spread
FROM distances JOIN spreads USING (marketplace, month_start)
WHERE distance > 3 * spreads.spread AND distance > 0.01
