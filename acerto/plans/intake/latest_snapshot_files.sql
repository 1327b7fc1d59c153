SELECT file_id, marketplace, report_date, folder, file_name, octet_length(content) AS size_bytes
FROM report_files
WHERE marketplace IN ('b2w', 'carrefour', 'colombo', 'viavarejo', 'zoom')
QUALIFY report_date = max(report_date) OVER (PARTITION BY marketplace)
    AND folder IN ('fup', 'marketplace') AND ends_with(file_name, '.csv')
