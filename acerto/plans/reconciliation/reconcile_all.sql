-- Uses: reconcile_b2w, reconcile_carrefour, reconcile_colombo, reconcile_viavarejo, reconcile_zoom
SELECT marketplace, order_code, invoice_no, opened_date, channel, erp_key, goods, freight,
    erp_total, feed_key, feed_total::DECIMAL(18, 2) AS feed_total, is_match,
    erp_key IS NULL AS missing_in_erp, feed_key IS NULL AS missing_in_feed
FROM (
    SELECT 'b2w' AS marketplace, *, sale AS feed_total FROM reconcile_b2w
    UNION ALL BY NAME
    SELECT 'carrefour' AS marketplace, *, sale + shipping AS feed_total FROM reconcile_carrefour
    UNION ALL BY NAME
    SELECT 'colombo' AS marketplace, * FROM reconcile_colombo
    UNION ALL BY NAME
    SELECT 'viavarejo' AS marketplace, *, txn_amount AS feed_total FROM reconcile_viavarejo
    UNION ALL BY NAME
    SELECT 'zoom' AS marketplace, *, cycle_amount AS feed_total FROM reconcile_zoom
)
