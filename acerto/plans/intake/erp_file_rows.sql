-- Uses: accepted_lines
SELECT file_id, marketplace, report_date, cells['order_code'] AS order_code,
    cells['invoice_no'] AS invoice_no, cells['opened_date'] AS opened_date,
    cells['goods'] AS goods, cells['freight'] AS freight
FROM accepted_lines
WHERE kind = 'erp'
