WITH $rules
SELECT canonical_vendor_id, invoice_year, invoice_month, spend_cents, last_date, months_in_frame,
       CAST(frame_total AS DOUBLE) / months_in_frame AS baseline_cents
FROM all_history_frame
