-- The invoiced ERP lines of marketplace orders.
-- Uses: typed_erp
SELECT * FROM (
    SELECT *, coalesce(goods, 0) + coalesce(freight, 0) AS line_total,
        CASE WHEN channel IN ('B2W_NEW_API', 'LOJAS AMERICANAS', 'SHOPTIME', 'SUBMARINO') THEN 'b2w'
            WHEN channel IN ('CARREFOUR', 'COLOMBO', 'VIAVAREJO', 'ZOOM') THEN lower(channel)
        END AS marketplace,
        if(channel = 'CARREFOUR', split_part(erp_key, '-', 1), erp_key) AS order_key
    FROM typed_erp
    WHERE invoice_no IS NOT NULL AND opened_date IS NOT NULL
)
WHERE marketplace IS NOT NULL AND order_key NOT IN ('', '-1')
