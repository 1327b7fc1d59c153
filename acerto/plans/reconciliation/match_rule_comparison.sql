-- Uses: reconcile_b2w, reconcile_viavarejo
WITH b2w AS (SELECT * FROM reconcile_b2w WHERE erp_key = feed_key),
viavarejo AS (SELECT * FROM reconcile_viavarejo WHERE erp_key = feed_key),
judged (rule_name, is_match, looked_at, is_equal) AS (
    SELECT 'sale', is_match, true, erp_total = sale FROM b2w
    UNION ALL
    SELECT 'sale_plus_shipping', is_match, true, erp_total = sale + shipping FROM b2w
    UNION ALL
    SELECT 'positive_sale', is_match, sale > 0, sale > 0 AND erp_total = sale FROM b2w
    UNION ALL
    SELECT 'transaction', is_match, true, abs(erp_total) = abs(txn_amount) FROM viavarejo
    UNION ALL
    SELECT 'goods_payout', is_match, true, abs(goods) = abs(payout) FROM viavarejo
)
SELECT marketplace, rule_name,
    count(*) FILTER (looked_at) AS paired_rows,
    count(*) FILTER (is_equal) AS equal_rows,
    count(*) FILTER (is_equal AND NOT is_match) AS gained,
    count(*) FILTER (is_match AND NOT is_equal) AS lost
FROM (
    VALUES ('b2w', 'sale'), ('b2w', 'sale_plus_shipping'), ('b2w', 'positive_sale'),
        ('viavarejo', 'transaction'), ('viavarejo', 'goods_payout')
) AS rules (marketplace, rule_name)
LEFT JOIN judged USING (rule_name)
GROUP BY marketplace, rule_name
