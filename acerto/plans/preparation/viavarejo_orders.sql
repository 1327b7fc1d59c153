-- Uses: typed_viavarejo
SELECT feed_key,
    coalesce(sum(txn_amount), 0)::DECIMAL(18, 2) AS txn_amount,
    coalesce(sum(commission), 0)::DECIMAL(18, 2) AS commission,
    coalesce(sum(commission_original), 0)::DECIMAL(18, 2) AS commission_original,
    coalesce(sum(payout), 0)::DECIMAL(18, 2) AS payout
FROM typed_viavarejo
GROUP BY ALL
