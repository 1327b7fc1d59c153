-- Uses: dropped_rows_audit, collapsed_entries, ledger_entries, reconcile_all
SELECT marketplace,
    coalesce(sum(amount) FILTER (kind = 'raw'), 0) AS raw_amount,
    coalesce(sum(amount) FILTER (kind = 'dropped'), 0) AS dropped_amount,
    coalesce(sum(amount) FILTER (kind = 'collapsed'), 0) AS collapsed_amount,
    coalesce(sum(amount) FILTER (kind = 'kept'), 0) AS kept_amount,
    coalesce(sum(amount) FILTER (kind = 'ordered'), 0) AS order_value,
    coalesce(sum(amount) FILTER (kind = 'reconciled'), 0) AS reconciled_value,
    reconciled_value - order_value AS recounted_value
FROM (
    SELECT unnest(['b2w', 'carrefour', 'colombo', 'viavarejo', 'zoom']), NULL, NULL
    UNION ALL SELECT 'b2w', 'raw', amount FROM typed_b2w
    UNION ALL SELECT 'carrefour', 'raw', amount FROM typed_carrefour
    UNION ALL SELECT 'colombo', 'raw', amount FROM typed_colombo
    UNION ALL SELECT 'viavarejo', 'raw', txn_amount FROM typed_viavarejo
    UNION ALL SELECT 'zoom', 'raw', cycle_amount FROM typed_zoom
    UNION ALL SELECT replace(table_name, '_ledger', ''), 'dropped', amount FROM dropped_rows_audit
        WHERE table_name <> 'erp_lines'
    UNION ALL SELECT 'carrefour', 'collapsed', removed_amount FROM collapsed_entries
    UNION ALL SELECT marketplace, 'kept', amount FROM ledger_entries
    UNION ALL SELECT marketplace, 'ordered', order_value FROM ledger_entries
    UNION ALL SELECT marketplace, 'reconciled', feed_total FROM reconcile_all
) AS amounts (marketplace, kind, amount)
GROUP BY marketplace
