WITH $rules
SELECT * FROM r3
