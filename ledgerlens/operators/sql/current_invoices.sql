WITH $rules
SELECT * FROM cur
