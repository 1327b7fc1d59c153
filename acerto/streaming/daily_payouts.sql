-- Uses: typed_viavarejo, typed_zoom
SELECT *,
    sum(payout) OVER (
        PARTITION BY marketplace ORDER BY received_date RANGE INTERVAL 6 DAYS PRECEDING
    ) AS payout_7d
FROM (
    SELECT marketplace, received_at::DATE AS received_date, count(*) AS row_count,
        coalesce(sum(amount), 0) AS amount, coalesce(sum(commission), 0) AS commission,
        coalesce(sum(payout), 0) AS payout
    FROM (
        SELECT 'viavarejo', received_at, txn_amount, commission, payout FROM typed_viavarejo
        UNION ALL
        SELECT 'zoom', received_at, cycle_amount, commission, payout FROM typed_zoom
        WHERE feed_key IS NOT NULL
    ) AS entries (marketplace, received_at, amount, commission, payout)
    GROUP BY 1, 2
)
