WITH $rules
SELECT * FROM month_breaks
