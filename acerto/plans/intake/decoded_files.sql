-- Every input file with its kind of export and its text, which is null if the bytes are invalid.
SELECT * EXCLUDE (content), if(folder = 'fup', 'erp', marketplace) AS kind,
    CASE WHEN kind IN ('erp', 'b2w') THEN coalesce(array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''), '')
        ELSE regexp_replace(try(decode(content)), '^\x{FEFF}', '') END AS text
FROM report_files
WHERE marketplace IN ('b2w', 'carrefour', 'colombo', 'viavarejo', 'zoom')
    AND folder IN ('fup', 'marketplace') AND ends_with(file_name, '.csv')
