WITH $rules
SELECT invoice_id, invoice_date, canonical_vendor_id,
       CAST(year(invoice_date) AS INT) AS invoice_year,
       CAST(month(invoice_date) AS INT) AS invoice_month,
       CAST(quarter(invoice_date) AS INT) AS invoice_quarter,
       CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', invoice_date) AS DATE) AS quarter_start
FROM cur
