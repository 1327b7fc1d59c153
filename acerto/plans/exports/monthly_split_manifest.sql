-- Uses: labelled_rows
SELECT marketplace, month_name, verdict,
    format('2020-07-15-{}-{}-consolidado-{}', marketplace, month_name, verdict) AS output_name,
    count(*) AS row_count,
    coalesce(sum(erp_total), 0) AS erp_total, coalesce(sum(feed_total), 0) AS feed_total
FROM labelled_rows
GROUP BY marketplace, month_name, verdict
