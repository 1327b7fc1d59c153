-- Uses: accepted_lines
SELECT file_id, marketplace, report_date,
    coalesce(cells['feed_key'], cells['raw_key']) AS key_text,
    coalesce(cells['entry_type'], cells['txn_type']) AS type_text,
    coalesce(cells['amount'], cells['txn_amount'], cells['cycle_amount']) AS amount_text
FROM accepted_lines
WHERE kind <> 'erp'
