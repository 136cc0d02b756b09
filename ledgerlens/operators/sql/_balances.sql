inv AS (
  SELECT * FROM invoices
  WHERE invoice_id IS NOT NULL AND received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC) = 1
),
pay AS (
  SELECT invoice_id, CAST(round(paid_amount * 100) AS BIGINT) AS cents
  FROM (SELECT DISTINCT * FROM payments WHERE paid_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
  WHERE isfinite(paid_amount)
),
paid AS (SELECT invoice_id, CAST(sum(cents) AS BIGINT) AS cents FROM pay GROUP BY invoice_id),
balances AS (
  SELECT i.invoice_id, i.canonical_vendor_id, i.due_date, CAST(round(i.total_amount * 100) AS BIGINT) AS total_cents,
         coalesce(p.cents, 0) AS paid_cents, total_cents - paid_cents AS open_cents
  FROM inv i LEFT JOIN paid p ON p.invoice_id = i.invoice_id WHERE isfinite(i.total_amount)
)
