-- Carrefour orders with the number of entries that count.
-- Uses: carrefour_orders
SELECT orders.*, count(*) AS entries
FROM carrefour_orders AS orders JOIN carrefour_entries USING (feed_key)
GROUP BY ALL
