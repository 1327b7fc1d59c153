-- Uses: reconcile_b2w
SELECT
    row_number() OVER (
        ORDER BY is_match, erp_key IS NULL, feed_key IS NULL,
            order_code, invoice_no, opened_date, feed_key, store, order_date, order_ref
    ) AS row_no,
    order_code, invoice_no, opened_date, feed_key, store, order_date, order_ref, erp_total, sale,
    is_match, erp_key IS NULL AS missing_in_erp, feed_key IS NULL AS missing_in_feed
FROM reconcile_b2w
