-- Uses: typed_carrefour, typed_viavarejo, typed_zoom
SELECT * FROM (
    SELECT marketplace, key_text, source_file,
        coalesce(net, 0)::DECIMAL(18, 2) AS stated,
        (coalesce(gross, 0) - coalesce(deduction, 0))::DECIMAL(18, 2) AS computed,
        (stated - computed)::DECIMAL(18, 2) AS difference
    FROM (
        SELECT 'carrefour', raw_key, source_file, amount, credit, debit FROM typed_carrefour
        UNION ALL
        SELECT 'viavarejo', key_text, source_file, payout, txn_amount, commission
        FROM typed_viavarejo
        UNION ALL
        SELECT 'zoom', key_text, source_file, payout, cycle_amount, commission FROM typed_zoom
    ) AS figures (marketplace, key_text, source_file, net, gross, deduction)
)
WHERE difference <> 0
