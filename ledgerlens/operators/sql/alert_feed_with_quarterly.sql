WITH $rules
SELECT * FROM feed_with_quarterly
