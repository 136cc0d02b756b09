WITH $rules
SELECT invoice_id, canonical_vendor_id, invoice_date, period_end_date, max_line_end_date, end_date, days_ahead
FROM coverage
