WITH $rules
SELECT canonical_vendor_id, invoice_year, invoice_month, spend_cents, baseline_cents,
       CASE WHEN spend_cents < 10000 THEN 'under_100' WHEN spend_cents < 100000 THEN 'low'
            WHEN spend_cents < 1000000 THEN 'middle' ELSE 'high' END AS tier,
       CAST(k2 AS DOUBLE) / 2 AS multiple,
       coalesce(k2 IS NOT NULL AND 2 * CAST(spend_cents AS HUGEINT) * months_in_frame
                >= k2 * CAST(frame_total AS HUGEINT), false) AS fires
FROM trailing_tiers
