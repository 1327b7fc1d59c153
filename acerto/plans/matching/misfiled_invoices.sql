-- Uses: erp_invoices, order_balances
WITH channels (channel, marketplace) AS (
    VALUES ('B2W_NEW_API', 'b2w'), ('LOJAS AMERICANAS', 'b2w'), ('SHOPTIME', 'b2w'),
        ('SUBMARINO', 'b2w'), ('CARREFOUR', 'carrefour'), ('COLOMBO', 'colombo'),
        ('VIAVAREJO', 'viavarejo'), ('ZOOM', 'zoom')
),
strays AS (
    SELECT order_code, erp_total,
        regexp_extract(upper(order_code), '(?s)^(.*?[^A-Z0-9])0*([1-9]\d*)', ['name', 'number'])
            AS parts
    FROM erp_invoices
    WHERE channel NOT IN (SELECT channel FROM channels)
),
misfiled AS (
    SELECT marketplace, parts.number AS order_key, min(order_code) AS order_code,
        count(*) AS invoices, sum(erp_total)::DECIMAL(18, 2) AS amount
    FROM strays
    JOIN channels ON regexp_replace(parts.name, '[^A-Z0-9]', '', 'g')
        = regexp_replace(channel, '[^A-Z0-9]', '', 'g')
    GROUP BY ALL
)
SELECT misfiled.*, status,
    CASE WHEN coalesce(entries, 0) = 0 THEN 'erp_only'
        WHEN erp_total + amount = feed_total THEN 'equal'
        ELSE 'different' END AS status_if_corrected
FROM misfiled LEFT JOIN order_balances USING (marketplace, order_key)
