SELECT invoice_id, line_item_id, period_start_date, period_end_date, total_amount,
       canonical_line_item_id, received_at
FROM line_items
WHERE line_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY received_at DESC) = 1
