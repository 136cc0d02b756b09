WITH $rules
SELECT *, CAST(date_trunc('month', alert_date) AS DATE) AS alert_month FROM feed
