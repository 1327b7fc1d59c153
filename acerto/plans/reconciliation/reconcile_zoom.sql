-- Uses: erp_invoices, zoom_cycles
SELECT *, coalesce(erp_total = cycle_amount, false) AS is_match
FROM (SELECT * FROM erp_invoices WHERE channel = 'ZOOM')
FULL JOIN zoom_cycles ON erp_key = feed_key
