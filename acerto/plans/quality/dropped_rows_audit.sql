-- Uses: typed_erp, typed_b2w, typed_carrefour, typed_colombo, typed_zoom
SELECT table_name, reason, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT 'erp_lines', coalesce(goods, 0) + coalesce(freight, 0),
        CASE WHEN invoice_no IS NULL THEN 'invoice_no'
            WHEN opened_date IS NULL THEN 'opened_date' END
    FROM typed_erp
    UNION ALL
    SELECT 'b2w_ledger', amount,
        CASE WHEN store IS NULL THEN 'store' WHEN order_date IS NULL THEN 'order_date'
            WHEN entry_type IS NULL THEN 'entry_type' END
    FROM typed_b2w
    UNION ALL
    SELECT 'carrefour_ledger', amount,
        CASE WHEN raw_key IS NULL THEN 'raw_key' WHEN entry_type IS NULL THEN 'entry_type' END
    FROM typed_carrefour
    UNION ALL
    SELECT 'colombo_ledger', amount,
        CASE WHEN feed_key IS NULL THEN 'feed_key'
            WHEN order_date_text IS NULL THEN 'order_date_text'
            WHEN instalments IS NULL THEN 'instalments'
            WHEN entry_type IS NULL THEN 'entry_type' END
    FROM typed_colombo
    UNION ALL
    SELECT 'zoom_ledger', cycle_amount, CASE WHEN feed_key IS NULL THEN 'feed_key' END
    FROM typed_zoom
) AS checked (table_name, amount, reason)
WHERE reason IS NOT NULL
GROUP BY ALL
