-- The trimmed header names of each input file that has a header.
-- Uses: file_lines
SELECT file_id,
    [regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR name IN fields]
        AS header
FROM file_lines
WHERE is_header
