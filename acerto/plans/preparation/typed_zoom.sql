-- Every Zoom ledger row with its values read; unreadable ones are null.
SELECT
    feed_key AS key_text,
    nullif(regexp_extract(feed_key, '^ *0*(\d+)(\.\d+)? *$', 1), '') AS feed_key,
    TRY_CAST(regexp_extract(replace(replace(cycle_amount, '.', ''), ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS cycle_amount,
    TRY_CAST(regexp_extract(replace(replace(commission, '.', ''), ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS commission,
    TRY_CAST(regexp_extract(replace(replace(payout, '.', ''), ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS payout,
    remark,
    source_file,
    received_at
FROM zoom_ledger
