-- Where each file that has a header has each column of its export; null if it lacks the column.
-- Uses: file_headers, export_columns
SELECT file_id, marketplace, report_date, folder, modified_at, export_columns.*,
    [i FOR i IN generate_series(1, len(header)) IF header[i] = header_name][occurrence] AS place
FROM decoded_files JOIN file_headers USING (file_id) JOIN export_columns USING (kind)
