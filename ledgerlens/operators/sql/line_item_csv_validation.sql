WITH $line_item_csv
SELECT file_name, line_number, status, invoice_id, line_item_id, period_start_date, period_end_date, total_amount, canonical_line_item_id
FROM checked WHERE status NOT IN ('blank', 'header')
