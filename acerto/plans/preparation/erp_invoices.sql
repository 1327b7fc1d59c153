-- Uses: typed_erp
SELECT order_code, invoice_no, opened_date, channel, erp_key,
    coalesce(sum(goods), 0)::DECIMAL(18, 2) AS goods,
    coalesce(sum(freight), 0)::DECIMAL(18, 2) AS freight,
    (coalesce(sum(goods), 0) + coalesce(sum(freight), 0))::DECIMAL(18, 2) AS erp_total
FROM typed_erp
WHERE invoice_no IS NOT NULL AND opened_date IS NOT NULL
GROUP BY ALL
