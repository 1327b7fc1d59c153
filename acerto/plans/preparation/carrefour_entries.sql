-- The Carrefour ledger rows that count: a repeated entry once, at its first arrival.
-- Uses: typed_carrefour
SELECT raw_key, feed_key, entry_type, amount, min(received_at) AS received_at
FROM typed_carrefour
WHERE raw_key IS NOT NULL AND entry_type IS NOT NULL
GROUP BY ALL
