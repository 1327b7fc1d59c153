-- Uses: typed_erp, erp_invoices, typed_carrefour, carrefour_orders, reconcile_carrefour
SELECT 'erp_lines' AS stage, count(erp_key) AS keyed_rows, count(DISTINCT erp_key) AS distinct_keys
FROM typed_erp
UNION ALL
SELECT 'erp_invoices', count(erp_key), count(DISTINCT erp_key) FROM erp_invoices
UNION ALL
SELECT 'ledger_rows', count(feed_key), count(DISTINCT feed_key) FROM typed_carrefour
UNION ALL
SELECT 'ledger_orders', count(feed_key), count(DISTINCT feed_key) FROM carrefour_orders
UNION ALL
SELECT 'reconciled_erp', count(erp_key), count(DISTINCT erp_key) FROM reconcile_carrefour
UNION ALL
SELECT 'reconciled_feed', count(feed_key), count(DISTINCT feed_key) FROM reconcile_carrefour
