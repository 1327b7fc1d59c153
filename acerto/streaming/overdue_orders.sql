-- Uses: erp_typed_lines, typed_viavarejo
WITH known AS (
    SELECT erp_key AS order_key, min(received_date) AS known_date, known_date + 30 AS due_date
    FROM erp_typed_lines
    WHERE channel = 'VIAVAREJO' AND erp_key <> ''
        AND invoice_no IS NOT NULL AND opened_date IS NOT NULL
    GROUP BY erp_key
),
reported AS (
    SELECT feed_key AS order_key, min(received_at)::DATE AS reported_date
    FROM typed_viavarejo
    GROUP BY ALL
),
arrivals AS (SELECT received_at FROM erp_lines UNION ALL SELECT received_at FROM viavarejo_ledger)
SELECT * FROM known LEFT JOIN reported USING (order_key)
WHERE (reported_date IS NULL OR reported_date > due_date)
    AND due_date < (SELECT max(received_at)::DATE FROM arrivals)
