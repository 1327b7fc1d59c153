-- Uses: colombo_entries
WITH sums AS (
    SELECT feed_key, order_ref, order_date_text, instalments,
        coalesce(sum(amount) FILTER (entry_type = 'Venda Marketplace'), 0) AS sale,
        coalesce(sum(amount) FILTER (entry_type = 'Comissão'), 0) AS commission,
        coalesce(sum(amount), 0) AS total
    FROM colombo_entries
    GROUP BY ALL
),
whole_numbers AS (
    SELECT *, abs(commission * 1000000)::HUGEINT AS fee, abs(sale * 100)::HUGEINT AS net FROM sums
)
SELECT feed_key, order_ref, order_date_text, instalments,
    sale::DECIMAL(18, 2) AS sale, commission::DECIMAL(18, 2) AS commission,
    (total - sale - commission)::DECIMAL(18, 2) AS other_amount,
    (sale * instalments)::DECIMAL(18, 2) AS feed_total,
    -- To four places, halves to even: round halves up, then step back where that made it odd.
    ((2 * fee + net) // nullif(2 * net, 0) - (2 * fee % nullif(4 * net, 0) = net)::INT)
        / 10000 AS commission_rate
FROM whole_numbers
