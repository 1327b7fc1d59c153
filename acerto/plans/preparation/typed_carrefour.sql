-- Every Carrefour ledger row with its values read; unreadable ones are null.
SELECT
    raw_key,
    CASE WHEN raw_key IS NOT NULL THEN split_part(raw_key, '-', 1) END AS feed_key,
    entry_type,
    TRY_CAST(regexp_extract(amount,
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(regexp_extract(debit,
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS debit,
    TRY_CAST(regexp_extract(credit,
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS credit,
    source_file,
    received_at
FROM carrefour_ledger
