-- Uses: order_lines, ledger_entries
WITH arrivals AS (
    SELECT marketplace, order_key, received_at::DATE AS day, line_total, NULL AS order_value
    FROM order_lines
    UNION ALL
    SELECT marketplace, feed_key, received_date, NULL, order_value
    FROM ledger_entries
    WHERE feed_key NOT IN ('', '-1')
),
daily AS (
    SELECT DISTINCT marketplace, order_key, day,
        CASE WHEN count(order_value) OVER so_far = 0 THEN 'erp_only'
            WHEN count(line_total) OVER so_far = 0 THEN 'feed_only'
            WHEN sum(order_value) OVER so_far = sum(line_total) OVER so_far THEN 'equal'
            ELSE 'different' END AS status
    FROM arrivals
    WINDOW so_far AS (PARTITION BY marketplace, order_key ORDER BY day)
),
turns AS (
    SELECT * FROM daily
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY marketplace, order_key ORDER BY day)
)
SELECT marketplace, order_key, day AS valid_from,
    lead(day) OVER (PARTITION BY marketplace, order_key ORDER BY day) AS valid_to, status
FROM turns
