-- Uses: order_balances, b2w_deliveries
WITH RECURSIVE orders AS (SELECT * FROM order_balances WHERE marketplace = 'b2w'),
documents AS (
    SELECT order_key, 'invoice' AS kind, invoice_no AS number FROM order_lines
    WHERE marketplace = 'b2w'
    UNION
    SELECT feed_key, 'purchase', order_ref FROM b2w_deliveries WHERE feed_key <> '-1'
),
links AS (
    SELECT DISTINCT one.order_key AS here, other.order_key AS there
    FROM documents AS one JOIN documents AS other USING (kind, number)
    WHERE number NOT IN ('', '0')
),
reach (order_key, reached) AS (
    SELECT order_key, order_key FROM orders
    UNION
    SELECT order_key, there FROM reach JOIN links ON reached = here
),
membership AS (SELECT order_key, min(reached) AS group_key FROM reach GROUP BY order_key)
SELECT order_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size, difference,
    sum(difference) OVER (PARTITION BY group_key) AS group_difference,
    difference <> 0 AND group_difference = 0 AS explained
FROM orders JOIN membership USING (order_key)
