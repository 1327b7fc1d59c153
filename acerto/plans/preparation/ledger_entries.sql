-- Uses: b2w_entries, carrefour_entries, colombo_entries, typed_viavarejo, typed_zoom
SELECT marketplace, feed_key, entry_type,
    coalesce(amount, 0)::DECIMAL(18, 2) AS amount,
    coalesce(if(is_sale, amount, 0), 0)::DECIMAL(18, 2) AS sale,
    coalesce(if(is_sale, amount * times, 0), 0)::DECIMAL(18, 2) AS order_value,
    coalesce(commission, 0)::DECIMAL(18, 2) AS commission,
    received_at::DATE AS received_date
FROM (
    SELECT 'b2w', feed_key, entry_type, amount, entry_type = 'Venda Marketplace', 1,
        if(entry_type = 'Comissão', amount, 0), received_at
    FROM b2w_entries
    UNION ALL
    SELECT 'carrefour', feed_key, entry_type, amount,
        entry_type IN ('Valor do pedido', 'Valor do envio do pedido'), 1,
        if(entry_type = 'Taxas de comissão', amount, 0), received_at
    FROM carrefour_entries
    UNION ALL
    SELECT 'colombo', feed_key, entry_type, amount, entry_type = 'Venda Marketplace', instalments,
        if(entry_type = 'Comissão', amount, 0), received_at
    FROM colombo_entries
    UNION ALL
    SELECT 'viavarejo', feed_key, coalesce(txn_type, ''), txn_amount, true, 1, commission,
        received_at
    FROM typed_viavarejo
    UNION ALL
    SELECT 'zoom', feed_key, '', cycle_amount, true, 1, commission, received_at
    FROM typed_zoom
    WHERE feed_key IS NOT NULL
) AS kept (marketplace, feed_key, entry_type, amount, is_sale, times, commission, received_at)
