-- Uses: colombo_entries
SELECT * EXCLUDE (cents_to_come),
    CASE sign(received_count - instalments) WHEN -1 THEN 'open' WHEN 0 THEN 'complete'
        ELSE 'excess' END AS status,
    (sign(cents_to_come) * ((2 * abs(cents_to_come) + received_count) // (2 * received_count))
        * 0.01)::DECIMAL(18, 2) AS outstanding_amount
FROM (
    SELECT feed_key, instalments, count(*) AS received_count,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS received_amount,
        max(received_at)::DATE AS last_received,
        (coalesce(sum(amount), 0) * 100)::BIGINT * greatest(instalments - count(*), 0)
            AS cents_to_come
    FROM colombo_entries
    WHERE entry_type = 'Venda Marketplace'
    GROUP BY feed_key, instalments
)
