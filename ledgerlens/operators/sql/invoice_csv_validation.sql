WITH $invoice_csv
SELECT file_name, line_number, status, invoice_id, invoice_date, due_date, period_start_date, period_end_date, total_amount, canonical_vendor_id
FROM checked WHERE status NOT IN ('blank', 'header')
