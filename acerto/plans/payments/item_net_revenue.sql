-- Uses: order_lines, ledger_entries
WITH nets AS (
    SELECT marketplace, feed_key AS order_key,
        (100 * sum(amount - if(marketplace IN ('viavarejo', 'zoom'), commission, 0)))::HUGEINT AS net
    FROM ledger_entries
    GROUP BY ALL
),
items AS (
    SELECT marketplace, order_key, coalesce(item_code, '') AS item_code, sum(line_total) AS value
    FROM order_lines
    GROUP BY ALL
),
weighed AS (
    SELECT *, if(max(abs(value)) OVER own = 0, 1, 100 * abs(value))::HUGEINT AS weight
    FROM items JOIN nets USING (marketplace, order_key)
    WINDOW own AS (PARTITION BY marketplace, order_key)
),
cut AS (
    SELECT *, abs(net) * weight // sum(weight) OVER own AS cents,
        abs(net) * weight % sum(weight) OVER own AS cut_off
    FROM weighed
    WINDOW own AS (PARTITION BY marketplace, order_key)
),
shares AS (
    SELECT *, row_number() OVER (own ORDER BY cut_off DESC, item_code) AS place,
        abs(net) - sum(cents) OVER own AS cents_left
    FROM cut
    WINDOW own AS (PARTITION BY marketplace, order_key)
)
SELECT marketplace, item_code, count(*) AS order_count, sum(value) AS erp_total,
    (sum(sign(net) * (cents + (place <= cents_left)::INT)) * 0.01)::DECIMAL(38, 2) AS net_amount
FROM shares
GROUP BY ALL
