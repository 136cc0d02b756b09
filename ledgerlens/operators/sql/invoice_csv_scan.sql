WITH $invoice_csv
SELECT * FROM scan
