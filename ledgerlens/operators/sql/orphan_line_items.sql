WITH lines AS (
  SELECT * FROM line_items WHERE line_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY received_at DESC) = 1
)
SELECT line_item_id, invoice_id, period_start_date, period_end_date, total_amount, canonical_line_item_id,
       received_at,
       CASE WHEN invoice_id IS NULL THEN 'null_invoice_id' ELSE 'unknown_invoice' END AS reason
FROM lines l
WHERE l.invoice_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = l.invoice_id)
