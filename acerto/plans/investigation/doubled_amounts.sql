-- Uses: reconcile_b2w
SELECT order_code, invoice_no, opened_date, feed_key, store, order_date, order_ref, erp_total, sale
FROM reconcile_b2w
WHERE NOT is_match AND erp_total = 2 * sale
