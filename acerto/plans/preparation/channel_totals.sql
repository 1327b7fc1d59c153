-- Uses: erp_invoices
SELECT channel, count(*) AS invoices, sum(goods) AS goods, sum(freight) AS freight
FROM erp_invoices
GROUP BY ALL
