-- Uses: accepted_cells
WITH snapshots AS (
    SELECT marketplace, report_date,
        count(*) FILTER (folder = 'fup' AND status NOT IN ('ok', 'ignored')) AS erp_bad_files,
        count(*) FILTER (folder <> 'fup' AND status NOT IN ('ok', 'ignored')) AS feed_bad_files
    FROM file_intake_report
    WHERE marketplace IN ('b2w', 'carrefour', 'colombo', 'viavarejo', 'zoom')
    GROUP BY marketplace, report_date
),
missing AS (
    SELECT marketplace, report_date, count(*) AS n
    FROM snapshots
    JOIN export_columns ON kind IN ('erp', marketplace) AND is_required
    ANTI JOIN (SELECT * FROM located_columns WHERE place IS NOT NULL)
        USING (marketplace, report_date, kind, column_name)
    GROUP BY ALL
),
misfits AS (
    SELECT marketplace, report_date, count(text) AS n
    FROM accepted_cells
    WHERE NOT CASE form
        WHEN 'date' THEN try_strptime(regexp_extract(text,
            '^ *(\d\d?/\d\d?/(19|20|21)\d\d) *$', 1), '%d/%m/%Y') IS NOT NULL
        WHEN 'integer' THEN regexp_full_match(text, ' *\d+(\.\d+)? *')
        WHEN 'count' THEN regexp_full_match(text, ' *0*\d{1,3}(\.\d+)? *')
        WHEN 'dot' THEN regexp_full_match(text, ' *[+-]?\d{1,12}(\.\d+)? *')
        WHEN 'comma' THEN regexp_full_match(text, ' *[+-]?\d{1,12}([.,]\d+)? *')
        WHEN 'br' THEN regexp_full_match(replace(text, '.', ''), ' *[+-]?\d{1,12}(,\d+)? *')
    END
    GROUP BY ALL
)
SELECT snapshots.*, coalesce(missing.n, 0) AS missing_columns, coalesce(misfits.n, 0) AS unreadable,
    feed_bad_files = 0 AND missing_columns = 0 AND unreadable = 0 AS runs_lenient,
    runs_lenient AND erp_bad_files = 0 AS runs_strict
FROM snapshots
LEFT JOIN missing USING (marketplace, report_date)
LEFT JOIN misfits USING (marketplace, report_date)
