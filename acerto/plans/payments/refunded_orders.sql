-- Uses: ledger_entries, order_balances
WITH entries AS (
    SELECT *, lower(trim(entry_type, ' ')) AS kind,
        kind IN ('estorno de venda', 'reembolso do pedido') AS returns_sale,
        if(marketplace = 'carrefour', kind IN ('valor do pedido', 'valor do envio do pedido'),
            kind = 'venda marketplace') AS is_sale,
        kind IN ('estorno de comissão', 'reembolso de comissão',
            if(marketplace = 'carrefour', 'taxas de comissão', 'comissão')) AS is_commission
    FROM ledger_entries
    WHERE marketplace IN ('b2w', 'carrefour', 'colombo') AND feed_key NOT IN ('', '-1')
),
orders AS (
    SELECT marketplace, feed_key AS order_key,
        min(received_date) FILTER (returns_sale) AS refund_date,
        sum(if(is_sale, amount, 0))::DECIMAL(18, 2) AS sale,
        sum(if(returns_sale, -amount, 0))::DECIMAL(18, 2) AS refunded,
        sum(if(is_commission, -amount, 0))::DECIMAL(18, 2) AS commission_kept
    FROM entries
    GROUP BY ALL
    HAVING bool_or(returns_sale)
)
SELECT orders.*, erp_total, status, status = 'equal' AS still_matches,
    CASE WHEN sale <= 0 THEN 'no_sale' WHEN refunded < sale THEN 'partial'
        WHEN refunded = sale THEN 'full' ELSE 'excess' END AS extent
FROM orders JOIN order_balances USING (marketplace, order_key)
