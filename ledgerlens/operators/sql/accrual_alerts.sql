WITH $rules
SELECT * FROM r2
