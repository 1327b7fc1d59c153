-- A line is open if closed or plain fields are followed by one whose quotes never close.
-- Uses: file_intake_report, file_lines
WITH judged AS (
    SELECT file_id, line_no, if(kind = 'zoom', ',', ';') AS separator,
        regexp_matches(line_text, '(^|' || separator || ')"') AS is_quoted,
        regexp_full_match(line_text, replace(
            '(("([^"]|"")*"([^";][^;]*)?|[^";][^;]*|);)*"([^"]|"")*', ';', separator)) AS is_open
    FROM file_lines JOIN decoded_files USING (file_id)
    WHERE contains(line_text, '"')
)
SELECT file_id, marketplace, report_date, folder,
    count(*) FILTER (is_quoted) AS quoted_lines, count(*) FILTER (is_open) AS open_lines,
    min(line_no) FILTER (is_open) AS first_open_line
FROM file_intake_report LEFT JOIN judged USING (file_id)
WHERE status IN ('ok', 'long_lines')
GROUP BY ALL
