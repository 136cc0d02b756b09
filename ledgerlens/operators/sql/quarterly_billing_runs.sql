WITH $rules,
runs AS (
  SELECT canonical_vendor_id, min(i) AS s, max(i) AS e, count(*) AS n
  FROM quarter_runs GROUP BY canonical_vendor_id, grp
)
SELECT canonical_vendor_id, make_date(s // 4, (s % 4) * 3 + 1, 1) AS run_start,
       make_date(e // 4, (e % 4) * 3 + 1, 1) AS run_end, CAST(n AS INT) AS run_quarters,
       CAST(lead(s) OVER (PARTITION BY canonical_vendor_id ORDER BY s) - e - 1 AS INT) AS gap_after_quarters
FROM runs
