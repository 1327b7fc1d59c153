-- The Colombo ledger rows that count.
-- Uses: typed_colombo
SELECT * FROM typed_colombo
WHERE feed_key IS NOT NULL AND order_date_text IS NOT NULL
    AND instalments IS NOT NULL AND entry_type IS NOT NULL
