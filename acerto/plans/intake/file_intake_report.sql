-- Uses: file_headers
WITH counts AS (
    SELECT file_id, count(*) - 1 AS data_lines,
        count(*) FILTER (len(fields) < len(header)) AS short_lines,
        count(*) FILTER (len(fields) > len(header)) AS long_lines
    FROM file_lines JOIN file_headers USING (file_id)
    GROUP BY file_id
)
SELECT file_id, listed.marketplace, listed.report_date, listed.folder,
    CASE WHEN kind IS NULL THEN 'ignored' WHEN text IS NULL THEN 'bad_encoding'
        WHEN data_lines IS NULL THEN 'no_header' WHEN long_lines > 0 THEN 'long_lines'
        ELSE 'ok' END AS status,
    data_lines, short_lines, long_lines
FROM report_files AS listed
LEFT JOIN decoded_files USING (file_id)
LEFT JOIN counts USING (file_id)
