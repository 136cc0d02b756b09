WITH $rules
SELECT * FROM usual
