WITH $rules,
f AS (
  SELECT invoice_id, list_sort(list(DISTINCT alert_type)) AS alert_types
  FROM feed WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(DISTINCT alert_type) >= 2
)
SELECT f.invoice_id, c.canonical_vendor_id, c.invoice_date, f.alert_types, CAST(len(f.alert_types) AS INT) AS type_count
FROM f LEFT JOIN cur c ON f.invoice_id = c.invoice_id
