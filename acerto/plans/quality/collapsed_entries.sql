-- Uses: typed_carrefour
SELECT raw_key, entry_type, amount, count(*) AS copies, count(DISTINCT source_file) AS files,
    coalesce(sum(amount) - amount, 0)::DECIMAL(18, 2) AS removed_amount
FROM typed_carrefour
WHERE raw_key IS NOT NULL AND entry_type IS NOT NULL
GROUP BY raw_key, entry_type, amount
HAVING count(*) > 1
