-- Uses: erp_invoices, carrefour_orders
SELECT *, coalesce(goods = sale AND freight = shipping, false) AS is_match
FROM (SELECT * FROM erp_invoices WHERE channel = 'CARREFOUR')
FULL JOIN carrefour_orders ON erp_key = feed_key
