-- Uses: erp_invoices
SELECT erp_key, count(*) AS invoices, count(DISTINCT channel) AS channels,
    sum(erp_total) AS erp_total
FROM erp_invoices
GROUP BY ALL
HAVING count(*) > 1
