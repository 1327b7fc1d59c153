-- Uses: erp_invoices
SELECT *,
    (running_total * 100)::BIGINT // 1000000
        - ((running_total - erp_total) * 100)::BIGINT // 1000000 AS hits
FROM (
    SELECT order_code, invoice_no, opened_date, erp_total,
        sum(erp_total) OVER (ORDER BY opened_date, invoice_no, order_code) AS running_total
    FROM erp_invoices
    WHERE erp_total > 0
)
WHERE hits > 0
