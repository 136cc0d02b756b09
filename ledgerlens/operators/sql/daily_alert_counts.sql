WITH $rules
SELECT alert_date, alert_type, count(*) AS alert_count, count(DISTINCT canonical_vendor_id) AS vendor_count
FROM feed GROUP BY alert_date, alert_type
