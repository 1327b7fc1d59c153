-- Order balances with the first and last period of arrival that brought each a counted row.
-- Uses: order_balances
WITH arrivals AS (
    SELECT marketplace, order_key, received_at::DATE AS day FROM order_lines
    UNION ALL
    SELECT marketplace, feed_key, received_date FROM ledger_entries
),
batches AS (
    SELECT *, CASE WHEN day < '2020-06-01' THEN 1 WHEN day < '2020-07-01' THEN 2 ELSE 3 END AS batch
    FROM arrivals
)
SELECT marketplace, order_key, invoices, entries, erp_total, feed_total, status,
    min(batch) AS first_batch, max(batch) AS last_batch
FROM order_balances JOIN batches USING (marketplace, order_key)
GROUP BY ALL
