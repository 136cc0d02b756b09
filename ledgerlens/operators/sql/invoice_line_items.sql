WITH $rules,
lines AS (
  SELECT * FROM line_items WHERE line_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY received_at DESC) = 1
)
SELECT c.invoice_id, c.invoice_date, c.period_end_date, c.total_amount, c.canonical_vendor_id,
       l.line_item_id, l.period_start_date AS line_period_start_date,
       l.period_end_date AS line_period_end_date, l.total_amount AS line_total_amount,
       l.canonical_line_item_id
FROM cur c LEFT JOIN lines l ON c.invoice_id = l.invoice_id
