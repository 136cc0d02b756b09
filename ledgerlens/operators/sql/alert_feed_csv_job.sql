WITH $invoice_csv, $line_item_csv_li,
csv_invoices AS (
  SELECT invoice_id, invoice_date, due_date, period_start_date, period_end_date, total_amount, canonical_vendor_id, file_received_at AS received_at FROM scan WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY file_received_at DESC, file_name DESC, line_number DESC) = 1
),
$rules_csv
SELECT * FROM c_feed
