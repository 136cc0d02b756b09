WITH $balances,
late AS (SELECT *, DATE '2025-06-30' - due_date AS days FROM balances WHERE open_cents <> 0)
SELECT canonical_vendor_id, count(*) AS open_invoices, CAST(sum(open_cents) AS BIGINT) AS open_cents,
       CAST(coalesce(sum(open_cents) FILTER (days <= 0), 0) AS BIGINT) AS not_due_cents,
       CAST(coalesce(sum(open_cents) FILTER (days BETWEEN 1 AND 30), 0) AS BIGINT) AS overdue_1_30_cents,
       CAST(coalesce(sum(open_cents) FILTER (days BETWEEN 31 AND 60), 0) AS BIGINT) AS overdue_31_60_cents,
       CAST(coalesce(sum(open_cents) FILTER (days BETWEEN 61 AND 90), 0) AS BIGINT) AS overdue_61_90_cents,
       CAST(coalesce(sum(open_cents) FILTER (days > 90), 0) AS BIGINT) AS overdue_over_90_cents,
       CAST(coalesce(sum(open_cents) FILTER (days IS NULL), 0) AS BIGINT) AS no_due_date_cents
FROM late GROUP BY canonical_vendor_id
