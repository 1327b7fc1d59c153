-- Uses: typed_zoom
SELECT source_file,
    count(*) FILTER (key_text IS NULL) AS total_lines,
    count(key_text) AS order_rows,
    coalesce(sum(cycle_amount) FILTER (key_text IS NOT NULL), 0) AS listed_amount,
    CASE WHEN total_lines = 1 THEN coalesce(sum(cycle_amount) FILTER (key_text IS NULL), 0)
        END::DECIMAL(18, 2) AS stated_amount,
    CASE WHEN total_lines = 0 THEN 'no_total' WHEN total_lines > 1 THEN 'ambiguous'
        WHEN listed_amount = stated_amount THEN 'equal' ELSE 'different' END AS status
FROM typed_zoom
GROUP BY source_file
