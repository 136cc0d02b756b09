WITH $rules
SELECT canonical_vendor_id, count(*) AS accrual_invoices,
       CAST(coalesce(sum(CASE WHEN isfinite(total_amount) THEN CAST(round(total_amount * 100) AS BIGINT) END), 0)
            AS BIGINT) AS accrual_cents,
       max(end_date) AS latest_end_date
FROM coverage WHERE days_ahead > 90 GROUP BY canonical_vendor_id
