-- Uses: typed_viavarejo
SELECT feed_key, received_at::DATE AS received_date, txn_type, txn_amount,
    count(*) OVER (PARTITION BY feed_key) AS key_rows
FROM typed_viavarejo
QUALIFY key_rows > 1
ORDER BY feed_key DESC, received_date DESC, txn_type DESC NULLS LAST, txn_amount DESC NULLS LAST
LIMIT 50
