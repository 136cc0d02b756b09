WITH $rules,
lines AS (
  SELECT * FROM line_items WHERE line_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY received_at DESC) = 1
),
items AS (
  SELECT c.canonical_vendor_id, c.invoice_date, l.period_start_date AS s, l.period_end_date AS e, l.total_amount AS amount
  FROM cur c JOIN lines l ON c.invoice_id = l.invoice_id WHERE isfinite(l.total_amount)
  UNION ALL
  SELECT canonical_vendor_id, invoice_date, period_start_date, period_end_date, total_amount
  FROM cur WHERE isfinite(total_amount)
    AND invoice_id NOT IN (SELECT invoice_id FROM lines WHERE invoice_id IS NOT NULL AND isfinite(total_amount))
),
periods AS (
  SELECT canonical_vendor_id, CAST(round(amount * 100) AS HUGEINT) AS cents,
         CASE WHEN s <= e THEN s ELSE invoice_date END AS a, CASE WHEN s <= e THEN e ELSE invoice_date END AS b
  FROM items
),
days AS (
  SELECT canonical_vendor_id, cents, a, b, b - a + 1 AS n,
         CAST(unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM periods WHERE a IS NOT NULL
),
used AS (
  SELECT canonical_vendor_id, month, cents, n, greatest(0, month - a) AS before,
         least(n, CAST(month + INTERVAL 1 MONTH AS DATE) - a) AS after
  FROM days
)
SELECT canonical_vendor_id, month,
       CAST(sum(sign(cents) * ((2 * abs(cents) * after + n) // (2 * n) - (2 * abs(cents) * before + n) // (2 * n))) AS BIGINT)
         AS expense_cents
FROM used GROUP BY canonical_vendor_id, month
