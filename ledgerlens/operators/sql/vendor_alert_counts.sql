WITH $rules
SELECT canonical_vendor_id, alert_type, count(*) AS alert_count, min(alert_date) AS first_alert_date,
       max(alert_date) AS last_alert_date
FROM feed GROUP BY canonical_vendor_id, alert_type
