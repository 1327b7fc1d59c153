-- Uses: erp_invoices, b2w_deliveries
SELECT *, coalesce(erp_total = sale, false) AS is_match
FROM (
    SELECT * FROM erp_invoices
    WHERE channel IN ('B2W_NEW_API', 'LOJAS AMERICANAS', 'SHOPTIME', 'SUBMARINO')
)
FULL JOIN b2w_deliveries ON erp_key = feed_key
