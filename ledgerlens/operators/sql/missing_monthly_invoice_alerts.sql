WITH $rules
SELECT * FROM r4
