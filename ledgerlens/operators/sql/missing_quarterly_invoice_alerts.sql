WITH $rules
SELECT * FROM r5
