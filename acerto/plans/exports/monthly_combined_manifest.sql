-- Uses: labelled_rows
SELECT marketplace, month_name,
    format('2020-07-15-{}-{}-consolidado', marketplace, month_name) AS output_name,
    count(*) AS row_count, count(*) FILTER (is_match) AS equal_rows,
    min(opened_date) AS first_date, max(opened_date) AS last_date
FROM labelled_rows
GROUP BY marketplace, month_name
