WITH $rules,
base AS (
  SELECT canonical_vendor_id, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
         count(*) AS invoice_count,
         CAST(coalesce(sum(CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS BIGINT) END), 0)
              AS BIGINT) AS total_spend_cents
  FROM dated GROUP BY canonical_vendor_id
),
g AS (SELECT canonical_vendor_id, max(days_passed) AS longest_gap_days FROM gaps GROUP BY canonical_vendor_id)
SELECT b.canonical_vendor_id, first_invoice_date, last_invoice_date, invoice_count, u.active_months,
       total_spend_cents, CAST(g.longest_gap_days AS INT) AS longest_gap_days, u.usual_day
FROM base b JOIN g ON b.canonical_vendor_id = g.canonical_vendor_id
JOIN usual u ON b.canonical_vendor_id = u.canonical_vendor_id
