-- Uses: erp_invoices, colombo_deliveries
SELECT *, coalesce(erp_total = feed_total, false) AS is_match
FROM (SELECT * FROM erp_invoices WHERE channel = 'COLOMBO')
FULL JOIN colombo_deliveries ON erp_key = feed_key
