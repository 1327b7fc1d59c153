-- Uses: order_lines, ledger_entries
WITH erp AS (
    SELECT marketplace, order_key, count(DISTINCT (order_code, invoice_no, opened_date)) AS n,
        min(opened_date) AS opened_date, sum(freight) AS freight, sum(line_total) AS total
    FROM order_lines
    GROUP BY ALL
),
feed AS (
    SELECT marketplace, feed_key AS order_key, count(*) AS n,
        min(received_date) AS first_entry_date, sum(order_value) AS total
    FROM ledger_entries
    WHERE feed_key NOT IN ('', '-1')
    GROUP BY ALL
)
SELECT marketplace, order_key, coalesce(erp.n, 0) AS invoices, coalesce(feed.n, 0) AS entries,
    opened_date, first_entry_date, coalesce(freight, 0)::DECIMAL(18, 2) AS freight,
    coalesce(erp.total, 0)::DECIMAL(18, 2) AS erp_total,
    coalesce(feed.total, 0)::DECIMAL(18, 2) AS feed_total,
    (feed_total - erp_total)::DECIMAL(18, 2) AS difference,
    CASE WHEN entries = 0 THEN 'erp_only' WHEN invoices = 0 THEN 'feed_only'
        WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM erp FULL JOIN feed USING (marketplace, order_key)
