-- Invoices with their number of lines and the day on which the last one arrived.
-- Uses: erp_invoices
SELECT invoice.*, count(*) AS line_count, max(line.received_at)::DATE AS last_received
FROM erp_invoices AS invoice
JOIN typed_erp AS line USING (order_code, invoice_no, opened_date)
GROUP BY ALL
