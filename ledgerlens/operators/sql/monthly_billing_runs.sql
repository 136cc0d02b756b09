WITH $rules,
runs AS (
  SELECT canonical_vendor_id, min(i) AS s, max(i) AS e, count(*) AS n
  FROM month_runs GROUP BY canonical_vendor_id, grp
)
SELECT canonical_vendor_id, make_date(s // 12, s % 12 + 1, 1) AS run_start,
       make_date(e // 12, e % 12 + 1, 1) AS run_end, CAST(n AS INT) AS run_months,
       CAST(lead(s) OVER (PARTITION BY canonical_vendor_id ORDER BY s) - e - 1 AS INT) AS gap_after_months
FROM runs
