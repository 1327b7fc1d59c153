-- The entry type columns of the wide ledgers, apart from the names that they are given.
-- Uses: b2w_entries, carrefour_entries, colombo_entries
WITH sums AS (
    SELECT marketplace, row_key, entry_type, coalesce(sum(amount), 0) AS cell
    FROM (
        SELECT 'b2w', [feed_key, store, order_date::TEXT, order_ref], entry_type, amount
        FROM b2w_entries
        UNION ALL
        SELECT 'carrefour', [feed_key], entry_type, amount FROM carrefour_entries
        UNION ALL
        SELECT 'colombo', [feed_key, order_ref, order_date_text, instalments::TEXT], entry_type,
            amount
        FROM colombo_entries
    ) AS entries (marketplace, row_key, entry_type, amount)
    GROUP BY ALL
),
sizes AS (SELECT marketplace, count(DISTINCT row_key) AS cells FROM sums GROUP BY ALL)
SELECT marketplace, entry_type, cells, count(*) FILTER (cell <> 0) AS nonzero_cells,
    sum(cell) AS total
FROM sums JOIN sizes USING (marketplace)
GROUP BY marketplace, entry_type, cells
