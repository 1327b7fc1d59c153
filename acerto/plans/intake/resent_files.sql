SELECT file_id, marketplace, report_date, folder, file_name,
    first_value(file_id) OVER (
        PARTITION BY marketplace, report_date, folder, content ORDER BY modified_at, file_id
    ) AS original_id,
    octet_length(content) AS size_bytes
FROM report_files
WHERE marketplace IN ('b2w', 'carrefour', 'colombo', 'viavarejo', 'zoom')
    AND folder IN ('fup', 'marketplace') AND ends_with(file_name, '.csv')
    AND octet_length(content) > 0
QUALIFY file_id <> original_id
