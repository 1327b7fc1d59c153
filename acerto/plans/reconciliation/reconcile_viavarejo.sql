-- Uses: erp_invoices, viavarejo_orders
SELECT *, coalesce(abs(erp_total) = abs(txn_amount), false) AS is_match
FROM (SELECT * FROM erp_invoices WHERE erp_key <> '')
RIGHT JOIN viavarejo_orders ON erp_key = feed_key
