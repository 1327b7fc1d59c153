-- Uses: typed_erp
SELECT order_code, channel, erp_key, invoice_no, opened_date, goods, freight, branch,
    received_at::DATE AS received_date
FROM typed_erp
