-- The non-empty lines of the input files with their unquoted fields. The first is the header.
-- Uses: decoded_files
WITH texts AS (
    SELECT file_id, if(kind = 'zoom', ',', ';') AS separator,
        regexp_split_to_array(text, '\r?\n') AS lines
    FROM decoded_files
),
numbered AS (
    SELECT file_id, separator, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM texts
),
written AS (
    SELECT *, if(separator = ',',
        regexp_extract_all(',' || line_text, ',(("([^"]|"")*"?)?[^,]*)', 1),
        regexp_extract_all(';' || line_text, ';(("([^"]|"")*"?)?[^;]*)', 1)) AS raw_fields
    FROM numbered
    WHERE line_text <> ''
)
SELECT file_id, line_no, line_text,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    [
        if(field[1] = '"',
            replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"([^"]|"")*"?', ''),
            field)
        FOR field IN raw_fields
    ] AS fields
FROM written
