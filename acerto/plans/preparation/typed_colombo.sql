-- Every Colombo ledger row with its values read; unreadable ones are null.
SELECT
    regexp_replace(feed_key, '^0+(\d+)$', '\1') AS feed_key,
    coalesce(regexp_replace(order_ref, '^0+(\d+)$', '\1'), '') AS order_ref,
    order_date_text,
    TRY_CAST(regexp_extract(instalments, '^ *0*(\d{1,3})(\.\d+)? *$', 1) AS INT) AS instalments,
    entry_type,
    TRY_CAST(regexp_extract(amount,
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS amount,
    source_file,
    received_at
FROM colombo_ledger
