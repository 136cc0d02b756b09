WITH $rules
SELECT canonical_vendor_id, CAST(date_trunc('month', alert_date) AS DATE) AS alert_month,
       count(*) AS alert_count, list_sort(list(DISTINCT alert_type)) AS alert_types,
       count(*) FILTER (WHERE alert_type = 'no_invoice_received') AS missing_invoice_days,
       count(DISTINCT invoice_id) AS invoices_flagged
FROM feed GROUP BY canonical_vendor_id, date_trunc('month', alert_date)
