WITH $rules
SELECT * FROM r1
