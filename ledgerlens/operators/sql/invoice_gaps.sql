WITH $rules
SELECT * FROM gaps
