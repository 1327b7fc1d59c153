-- Uses: carrefour_entries
WITH sums AS (
    SELECT feed_key,
        coalesce(sum(amount) FILTER (entry_type = 'Valor do pedido'), 0) AS sale,
        coalesce(sum(amount) FILTER (entry_type = 'Valor do envio do pedido'), 0) AS shipping,
        coalesce(sum(amount) FILTER (entry_type = 'Taxas de comissão'), 0) AS commission,
        coalesce(sum(amount), 0) AS total
    FROM carrefour_entries
    GROUP BY ALL
),
whole_numbers AS (
    SELECT *, abs(commission * 1000000)::HUGEINT AS fee, abs(sale * 100)::HUGEINT AS net,
        abs((sale + shipping) * 100)::HUGEINT AS gross
    FROM sums
)
SELECT feed_key, sale::DECIMAL(18, 2) AS sale, shipping::DECIMAL(18, 2) AS shipping,
    commission::DECIMAL(18, 2) AS commission,
    (total - sale - shipping - commission)::DECIMAL(18, 2) AS other_amount,
    -- To four places, halves to even: round halves up, then step back where that made it odd.
    ((2 * fee + net) // nullif(2 * net, 0) - (2 * fee % nullif(4 * net, 0) = net)::INT)
        / 10000 AS commission_rate,
    ((2 * fee + gross) // nullif(2 * gross, 0) - (2 * fee % nullif(4 * gross, 0) = gross)::INT)
        / 10000 AS commission_rate_with_freight
FROM whole_numbers
