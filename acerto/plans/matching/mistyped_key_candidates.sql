-- Uses: order_balances
WITH pairs AS (
    SELECT erp.marketplace, erp.order_key AS a, feed.order_key AS b, erp.erp_total AS amount
    FROM order_balances AS erp
    JOIN order_balances AS feed
        ON erp.marketplace = feed.marketplace AND erp.erp_total = feed.feed_total
    WHERE erp.status = 'erp_only' AND feed.status = 'feed_only' AND erp.erp_total > 0
),
places AS (SELECT *, unnest(generate_series(1, greatest(length(a), length(b)))) AS i FROM pairs)
SELECT DISTINCT marketplace, a AS erp_key, b AS feed_key, amount,
    CASE WHEN length(a) <> length(b) THEN 'length' WHEN a[i + 1:] = b[i + 1:] THEN 'replace'
        ELSE 'swap' END AS edit
FROM places
WHERE left(a, i - 1) = left(b, i - 1) AND a[i] <> b[i] AND (
    a[i + 1:] = b[i + 1:] OR a[i + 1:] = b[i:] OR a[i:] = b[i + 1:]
    OR (a[i] = b[i + 1] AND a[i + 1] = b[i] AND a[i + 2:] = b[i + 2:])
)
