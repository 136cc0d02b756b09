WITH $invoice_csv,
candidates AS (
  SELECT invoice_id, invoice_date, due_date, period_start_date, period_end_date, total_amount, canonical_vendor_id, received_at, 0 AS from_drop, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INT) AS line_number
  FROM invoices
  UNION ALL
  SELECT invoice_id, invoice_date, due_date, period_start_date, period_end_date, total_amount, canonical_vendor_id, file_received_at AS received_at, 1 AS from_drop, file_name, line_number
  FROM checked WHERE status = 'valid'
)
SELECT invoice_id, invoice_date, due_date, period_start_date, period_end_date, total_amount, canonical_vendor_id, received_at FROM candidates WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC NULLS LAST, from_drop DESC,
                           file_name DESC NULLS LAST, line_number DESC NULLS LAST) = 1
