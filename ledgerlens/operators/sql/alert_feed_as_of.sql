WITH $rules_as_of
SELECT * FROM feed
