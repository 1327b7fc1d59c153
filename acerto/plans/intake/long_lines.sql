-- Uses: file_headers
SELECT file_id, line_no, len(header)::INT AS header_fields, len(fields)::INT AS line_fields,
    line_text
FROM file_lines JOIN file_headers USING (file_id)
WHERE len(fields) > len(header)
