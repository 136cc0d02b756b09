WITH $rules
SELECT canonical_vendor_id, missed_month, day FROM missed_days
