-- Uses: reconcile_all
SELECT marketplace, count(*) AS row_count,
    count(*) FILTER (is_match) AS equal_rows,
    count(*) FILTER (NOT is_match) AS different_rows,
    count(*) FILTER (missing_in_erp) AS missing_in_erp,
    count(*) FILTER (missing_in_feed) AS missing_in_feed,
    count(*) FILTER (NOT missing_in_erp AND NOT missing_in_feed) AS paired_rows,
    count(*) FILTER (is_match) / count(*) AS match_rate
FROM reconcile_all
GROUP BY marketplace
