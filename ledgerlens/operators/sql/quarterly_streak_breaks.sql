WITH $rules
SELECT * FROM quarter_breaks
