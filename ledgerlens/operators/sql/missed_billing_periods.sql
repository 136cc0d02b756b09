WITH $rules
SELECT * FROM missed
