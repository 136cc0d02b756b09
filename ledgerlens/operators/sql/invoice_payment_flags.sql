WITH $balances,
twice AS (SELECT DISTINCT invoice_id FROM pay WHERE cents > 0 GROUP BY invoice_id, cents HAVING count(*) > 1)
SELECT *, paid_cents <= 0 AS unpaid,
       coalesce(open_cents > 0 AND due_date < DATE '2025-06-30', false) AS overdue,
       open_cents < 0 AND invoice_id IN (SELECT invoice_id FROM twice WHERE invoice_id IS NOT NULL) AS double_paid
FROM balances WHERE total_cents > 0 AND (unpaid OR overdue OR double_paid)
