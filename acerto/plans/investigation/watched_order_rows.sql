-- Uses: erp_typed_lines, ledger_entries
SELECT * FROM (
    SELECT erp_key AS order_key, 'erp' AS origin, invoice_no AS detail,
        (coalesce(goods, 0) + coalesce(freight, 0))::DECIMAL(18, 2) AS amount, received_date
    FROM erp_typed_lines
    UNION ALL
    SELECT feed_key, marketplace, entry_type, amount, received_date FROM ledger_entries
)
WHERE order_key IN (SELECT order_key FROM watch_list)
