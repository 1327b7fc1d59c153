-- Per snapshot folder, the input files and what a lenient load makes of them.
-- Uses: file_intake_report
SELECT marketplace, report_date, folder, count(*) AS files,
    count(*) FILTER (is_rejected) AS rejected_files,
    coalesce(sum(data_lines - long_lines) FILTER (NOT is_rejected), 0)::BIGINT AS stored_rows,
    coalesce(sum(long_lines) FILTER (folder = 'fup'), 0)::BIGINT AS skipped_lines
FROM (
    SELECT *, if(folder = 'fup', status = 'no_header', status <> 'ok') AS is_rejected
    FROM file_intake_report
    WHERE status <> 'ignored'
)
GROUP BY marketplace, report_date, folder
