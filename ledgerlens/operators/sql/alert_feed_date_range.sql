WITH $rules
SELECT * FROM feed WHERE alert_date BETWEEN DATE '$start_date' AND DATE '$end_date'
