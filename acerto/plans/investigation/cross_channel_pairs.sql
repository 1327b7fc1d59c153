-- Uses: reconcile_viavarejo
SELECT order_code, invoice_no, opened_date, channel, feed_key, erp_total, txn_amount, is_match,
    (
        SELECT count(*) FROM erp_invoices AS own
        WHERE own.channel = 'VIAVAREJO' AND own.erp_key = pair.feed_key
    ) AS own_invoices
FROM reconcile_viavarejo AS pair
WHERE channel <> 'VIAVAREJO'
