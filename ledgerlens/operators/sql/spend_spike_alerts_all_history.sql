WITH $rules
SELECT * FROM r3_all
