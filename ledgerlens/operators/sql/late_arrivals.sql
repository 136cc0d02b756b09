WITH arrivals AS (
  SELECT invoice_id, min(received_at) AS first_received_at,
         arg_max({'invoice_date': invoice_date, 'vendor': canonical_vendor_id}, received_at) AS latest
  FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
current_dates AS (
  SELECT invoice_id, latest.vendor AS canonical_vendor_id, latest.invoice_date AS invoice_date, first_received_at
  FROM arrivals
)
SELECT invoice_id, canonical_vendor_id, invoice_date, first_received_at,
       CAST(CAST(timezone('UTC', first_received_at) AS DATE) - invoice_date AS INT) AS lag_days
FROM current_dates
WHERE invoice_date IS NOT NULL AND CAST(timezone('UTC', first_received_at) AS DATE) - invoice_date > $days
