-- Uses: ledger_entries
WITH sums AS (
    SELECT marketplace, feed_key, sum(sale) AS sale, abs(sum(commission)) AS commission,
        min(received_date) AS first_entry_date
    FROM ledger_entries
    WHERE feed_key NOT IN ('', '-1')
    GROUP BY ALL
),
whole_numbers AS (
    SELECT *, (commission * 1000000)::HUGEINT AS fee, (sale * 100)::HUGEINT AS net FROM sums
)
SELECT marketplace, feed_key, sale::DECIMAL(18, 2) AS sale,
    commission::DECIMAL(18, 2) AS commission,
    -- To four places, halves to even: round halves up, then step back where that made it odd.
    ((2 * fee + net) // nullif(2 * net, 0) - (2 * fee % nullif(4 * net, 0) = net)::INT)
        / 10000 AS rate,
    first_entry_date
FROM whole_numbers
WHERE sale > 0
