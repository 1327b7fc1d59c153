-- Uses: reconcile_all
SELECT marketplace, order_code, invoice_no, opened_date, erp_key, erp_total, feed_total,
    (feed_total - erp_total)::DECIMAL(18, 2) AS difference
FROM reconcile_all
WHERE NOT (is_match OR missing_in_erp OR missing_in_feed)
