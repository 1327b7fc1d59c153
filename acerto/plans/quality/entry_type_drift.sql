WITH named (marketplace, entry_type) AS (
    VALUES ('b2w', 'Venda Marketplace'), ('b2w', 'Frete B2W Entrega'),
        ('carrefour', 'Valor do pedido'), ('carrefour', 'Valor do envio do pedido'),
        ('carrefour', 'Taxas de comissão'),
        ('colombo', 'Venda Marketplace'), ('colombo', 'Comissão')
),
seen AS (
    SELECT marketplace, entry_type, count(*) AS row_count, min(received_at)::DATE AS first_seen
    FROM (
        SELECT 'b2w' AS marketplace, entry_type, received_at FROM b2w_ledger
        UNION ALL SELECT 'carrefour', entry_type, received_at FROM carrefour_ledger
        UNION ALL SELECT 'colombo', entry_type, received_at FROM colombo_ledger
    )
    WHERE entry_type IS NOT NULL
    GROUP BY ALL
)
SELECT marketplace, entry_type, 'unmapped' AS problem, row_count, first_seen,
    (
        SELECT alike.entry_type FROM named AS alike
        WHERE alike.marketplace = seen.marketplace
            AND lower(alike.entry_type) = lower(trim(seen.entry_type, ' '))
    ) AS resembles
FROM seen ANTI JOIN named USING (marketplace, entry_type)
UNION ALL
SELECT marketplace, entry_type, 'absent', 0, NULL, NULL
FROM named ANTI JOIN seen USING (marketplace, entry_type)
