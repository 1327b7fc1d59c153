-- Uses: typed_b2w, typed_carrefour, typed_colombo
SELECT marketplace, entry_type, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT 'b2w' AS marketplace, entry_type, amount FROM typed_b2w
    UNION ALL SELECT 'carrefour', entry_type, amount FROM typed_carrefour
    UNION ALL SELECT 'colombo', entry_type, amount FROM typed_colombo
)
WHERE entry_type IS NOT NULL
GROUP BY ALL
