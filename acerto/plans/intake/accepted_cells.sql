-- Each declared column of each line that a lenient run accepts, with null words read as null.
-- Uses: file_intake_report, located_columns
SELECT located.*, line_no,
    CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
        '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
    THEN fields[place] END AS text
FROM file_lines
JOIN file_headers USING (file_id)
JOIN file_intake_report USING (file_id)
JOIN located_columns AS located USING (file_id)
WHERE NOT is_header AND len(fields) <= len(header) AND (kind = 'erp' OR status = 'ok')
