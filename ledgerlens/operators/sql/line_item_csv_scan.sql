WITH $line_item_csv
SELECT * FROM scan
