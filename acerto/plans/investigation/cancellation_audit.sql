-- Uses: typed_viavarejo, erp_invoices
SELECT *,
    CASE WHEN sale_rows = 0 THEN 'no_sale' WHEN net_amount = 0 THEN 'full' ELSE 'remainder' END
        AS outcome,
    feed_key IN (SELECT erp_key FROM erp_invoices) AS invoiced
FROM (
    SELECT feed_key,
        count(*) FILTER (txn_type = 'CANCELAMENTO') AS cancellations,
        count(*) FILTER (txn_type = 'VENDA') AS sale_rows,
        coalesce(sum(txn_amount) FILTER (txn_type = 'CANCELAMENTO'), 0)::DECIMAL(18, 2)
            AS cancelled_amount,
        coalesce(sum(txn_amount), 0)::DECIMAL(18, 2) AS net_amount
    FROM typed_viavarejo
    WHERE feed_key <> ''
    GROUP BY feed_key
)
WHERE cancellations > 0
