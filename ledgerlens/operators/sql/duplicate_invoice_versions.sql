SELECT invoice_id, count(*) AS row_count, count(DISTINCT received_at) AS version_count,
       count(*) - count(DISTINCT received_at) AS exact_copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       list_sort(list_filter([
         CASE WHEN count(DISTINCT canonical_vendor_id) + max(CASE WHEN canonical_vendor_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'canonical_vendor_id' END,
         CASE WHEN count(DISTINCT due_date) + max(CASE WHEN due_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'due_date' END,
         CASE WHEN count(DISTINCT invoice_date) + max(CASE WHEN invoice_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'invoice_date' END,
         CASE WHEN count(DISTINCT period_end_date) + max(CASE WHEN period_end_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'period_end_date' END,
         CASE WHEN count(DISTINCT period_start_date) + max(CASE WHEN period_start_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'period_start_date' END,
         CASE WHEN count(DISTINCT total_amount) + max(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) > 1 THEN 'total_amount' END
       ], lambda x: x IS NOT NULL)) AS changed_columns
FROM invoices WHERE invoice_id IS NOT NULL
GROUP BY invoice_id HAVING count(*) > 1
