-- The B2W ledger rows that count.
-- Uses: typed_b2w
SELECT * FROM typed_b2w
WHERE store IS NOT NULL AND order_date IS NOT NULL AND entry_type IS NOT NULL
