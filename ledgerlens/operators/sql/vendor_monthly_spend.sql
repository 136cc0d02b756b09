WITH $rules
SELECT canonical_vendor_id, invoice_year, invoice_month, spend_cents, invoice_count, last_date FROM monthly
