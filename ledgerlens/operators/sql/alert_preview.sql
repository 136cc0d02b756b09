WITH $rules
SELECT *, CAST(row_number() OVER (PARTITION BY alert_type ORDER BY alert_date, alert_id) AS INT) AS rank
FROM feed
QUALIFY row_number() OVER (PARTITION BY alert_type ORDER BY alert_date, alert_id) <= $n
