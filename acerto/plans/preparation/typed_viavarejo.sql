-- Every Via Varejo ledger row with its values read; unreadable ones are null.
SELECT
    feed_key AS key_text,
    coalesce(regexp_replace(feed_key, '^0+(\d+)$', '\1'), '') AS feed_key,
    txn_type,
    TRY_CAST(regexp_extract(replace(txn_amount, ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS txn_amount,
    TRY_CAST(regexp_extract(replace(commission, ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS commission,
    TRY_CAST(regexp_extract(replace(commission_original, ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS commission_original,
    TRY_CAST(regexp_extract(replace(payout, ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS payout,
    source_file,
    received_at
FROM viavarejo_ledger
