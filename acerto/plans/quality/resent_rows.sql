-- Each raw row with its exported fields and its amounts, the latter spelt with a decimal dot.
WITH exported (table_name, source_file, received_at, fields, amounts) AS (
    SELECT 'erp_lines', source_file, received_at,
        [order_code, invoice_no, opened_date, goods, freight, branch, item_code, remark],
        [translate(goods, ',.', '.'), translate(freight, ',.', '.')]
    FROM erp_lines
    UNION ALL
    SELECT 'b2w_ledger', source_file, received_at,
        [feed_key, store, order_date, order_ref, entry_type, amount], [translate(amount, ',.', '.')]
    FROM b2w_ledger
    UNION ALL
    SELECT 'carrefour_ledger', source_file, received_at,
        [raw_key, quantity, entry_type, amount, debit, credit], [amount]
    FROM carrefour_ledger
    UNION ALL
    SELECT 'colombo_ledger', source_file, received_at,
        [feed_key, order_ref, order_date_text, instalments, entry_type, amount], [amount]
    FROM colombo_ledger
    UNION ALL
    SELECT 'viavarejo_ledger', source_file, received_at,
        [feed_key, txn_type, txn_amount, commission, commission_original, payout],
        [replace(txn_amount, ',', '.')]
    FROM viavarejo_ledger
    UNION ALL
    SELECT 'zoom_ledger', source_file, received_at,
        [feed_key, cycle_amount, commission, payout, remark], [translate(cycle_amount, ',.', '.')]
    FROM zoom_ledger
),
flagged AS (
    SELECT table_name, source_file,
        list_sum([
            TRY_CAST(regexp_extract(text, '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2))
            FOR text IN amounts
        ]) AS amount,
        row_number() OVER (PARTITION BY table_name, fields ORDER BY received_at, source_file) > 1
            AS is_repeat
    FROM exported
)
SELECT table_name, source_file, count(*) AS row_count,
    count(*) FILTER (is_repeat) AS repeated_rows,
    coalesce(sum(amount) FILTER (is_repeat), 0) AS repeated_amount
FROM flagged
GROUP BY ALL
HAVING repeated_rows > 0
