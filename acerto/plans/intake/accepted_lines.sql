-- The lines that a lenient run accepts, each with a map from column name to text.
-- Uses: accepted_cells
SELECT file_id, marketplace, report_date, kind, line_no,
    map_from_entries(list((column_name, text))) AS cells
FROM accepted_cells
GROUP BY ALL
