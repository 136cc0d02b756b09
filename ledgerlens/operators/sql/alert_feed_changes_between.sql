WITH $rules_t1, $rules_t2
SELECT CASE WHEN a.alert_id IS NULL THEN 'added' WHEN b.alert_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(b.alert_id, a.alert_id) AS alert_id,
       CASE WHEN b.alert_id IS NULL THEN a.alert_date ELSE b.alert_date END AS alert_date,
       CASE WHEN b.alert_id IS NULL THEN a.alert_text ELSE b.alert_text END AS alert_text,
       CASE WHEN b.alert_id IS NULL THEN a.alert_type ELSE b.alert_type END AS alert_type,
       CASE WHEN b.alert_id IS NULL THEN a.alert_location ELSE b.alert_location END AS alert_location,
       CASE WHEN b.alert_id IS NULL THEN a.invoice_id ELSE b.invoice_id END AS invoice_id,
       CASE WHEN b.alert_id IS NULL THEN a.canonical_vendor_id ELSE b.canonical_vendor_id END AS canonical_vendor_id,
       CASE WHEN a.alert_id IS NOT NULL AND b.alert_id IS NOT NULL THEN a.alert_text END AS previous_text
FROM t1_feed a FULL OUTER JOIN t2_feed b ON a.alert_id = b.alert_id
WHERE a.alert_id IS NULL OR b.alert_id IS NULL OR a.alert_text IS DISTINCT FROM b.alert_text
