-- Uses: located_columns
WITH problems AS (
    SELECT file_id, header_name, 'missing' AS problem
    FROM located_columns
    WHERE is_required AND place IS NULL
    UNION
    SELECT file_id, header_name, 'unknown'
    FROM (SELECT file_id, unnest(header) AS header_name FROM file_headers)
    JOIN decoded_files USING (file_id)
    ANTI JOIN export_columns USING (kind, header_name)
)
SELECT marketplace, report_date, folder, header_name, problem, count(*) AS files,
    min(modified_at)::DATE AS first_date
FROM problems JOIN report_files USING (file_id)
GROUP BY ALL
