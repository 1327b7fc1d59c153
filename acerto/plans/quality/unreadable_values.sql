SELECT table_name, source_file, cell.name AS column_name, cell.text AS value_text,
    count(*) AS occurrences
FROM (
    SELECT 'erp_lines', source_file, unnest([
        {name: 'opened_date', form: 'date', text: opened_date},
        {name: 'goods', form: 'br', text: goods},
        {name: 'freight', form: 'br', text: freight}])
    FROM erp_lines
    UNION ALL
    SELECT 'b2w_ledger', source_file, unnest([
        {name: 'feed_key', form: 'integer', text: feed_key},
        {name: 'order_date', form: 'date', text: order_date},
        {name: 'amount', form: 'br', text: amount}])
    FROM b2w_ledger
    UNION ALL
    SELECT 'carrefour_ledger', source_file, unnest([
        {name: 'amount', form: 'dot', text: amount},
        {name: 'debit', form: 'dot', text: debit},
        {name: 'credit', form: 'dot', text: credit}])
    FROM carrefour_ledger
    UNION ALL
    SELECT 'colombo_ledger', source_file, unnest([
        {name: 'instalments', form: 'count', text: instalments},
        {name: 'amount', form: 'dot', text: amount}])
    FROM colombo_ledger
    UNION ALL
    SELECT 'viavarejo_ledger', source_file, unnest([
        {name: 'txn_amount', form: 'comma', text: txn_amount},
        {name: 'commission', form: 'comma', text: commission},
        {name: 'commission_original', form: 'comma', text: commission_original},
        {name: 'payout', form: 'comma', text: payout}])
    FROM viavarejo_ledger
    UNION ALL
    SELECT 'zoom_ledger', source_file, unnest([
        {name: 'feed_key', form: 'integer', text: feed_key},
        {name: 'cycle_amount', form: 'br', text: cycle_amount},
        {name: 'commission', form: 'br', text: commission},
        {name: 'payout', form: 'br', text: payout}])
    FROM zoom_ledger
) AS cells (table_name, source_file, cell)
WHERE cell.text IS NOT NULL AND NOT CASE cell.form
    WHEN 'date' THEN try_strptime(regexp_extract(cell.text,
        '^ *(\d\d?/\d\d?/(19|20|21)\d\d) *$', 1), '%d/%m/%Y') IS NOT NULL
    WHEN 'integer' THEN regexp_full_match(cell.text, ' *\d+(\.\d+)? *')
    WHEN 'count' THEN regexp_full_match(cell.text, ' *0*\d{1,3}(\.\d+)? *')
    WHEN 'dot' THEN regexp_full_match(cell.text, ' *[+-]?\d{1,12}(\.\d+)? *')
    WHEN 'comma' THEN regexp_full_match(cell.text, ' *[+-]?\d{1,12}([.,]\d+)? *')
    WHEN 'br' THEN regexp_full_match(replace(cell.text, '.', ''), ' *[+-]?\d{1,12}(,\d+)? *')
END
GROUP BY ALL
