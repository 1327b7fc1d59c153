-- Uses: b2w_entries
SELECT * EXCLUDE (total), (total - sale - shipping)::DECIMAL(18, 2) AS other_amount
FROM (
    SELECT feed_key, store, order_date, order_ref,
        coalesce(sum(amount) FILTER (entry_type = 'Venda Marketplace'), 0)::DECIMAL(18, 2) AS sale,
        coalesce(sum(amount) FILTER (entry_type = 'Frete B2W Entrega'), 0)::DECIMAL(18, 2)
            AS shipping,
        coalesce(sum(amount), 0) AS total
    FROM b2w_entries
    GROUP BY ALL
)
