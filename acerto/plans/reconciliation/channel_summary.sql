-- Uses: reconcile_all
SELECT marketplace, coalesce(channel, upper(marketplace)) AS channel, period,
    coalesce(sum(goods), 0) AS goods, coalesce(sum(freight), 0) AS freight,
    coalesce(sum(erp_total), 0) AS erp_total, coalesce(sum(feed_total), 0) AS feed_total,
    count(*) FILTER (is_match) AS equal_rows,
    count(*) FILTER (NOT is_match) AS different_rows,
    count(*) FILTER (missing_in_erp) AS missing_in_erp,
    count(*) FILTER (missing_in_feed) AS missing_in_feed
FROM (
    SELECT *, 'all' AS period FROM reconcile_all
    UNION ALL
    SELECT *, 'range' FROM reconcile_all WHERE opened_date BETWEEN '2020-05-01' AND '2020-05-15'
)
GROUP BY 1, 2, 3
