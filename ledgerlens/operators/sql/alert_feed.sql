WITH $rules
SELECT * FROM feed
