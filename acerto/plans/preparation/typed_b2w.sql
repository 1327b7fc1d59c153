-- Every B2W ledger row with its values read; unreadable ones are null.
SELECT
    coalesce(nullif(regexp_extract(feed_key, '^ *0*(\d+)(\.\d+)? *$', 1), ''), '-1') AS feed_key,
    store,
    try_strptime(regexp_extract(order_date,
        '^ *(\d\d?/\d\d?/(19|20|21)\d\d) *$', 1), '%d/%m/%Y')::DATE AS order_date,
    coalesce(regexp_replace(order_ref, '^0+(\d+)$', '\1'), '') AS order_ref,
    entry_type,
    TRY_CAST(regexp_extract(replace(replace(amount, '.', ''), ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS amount,
    source_file,
    received_at
FROM b2w_ledger
