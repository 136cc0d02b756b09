WITH $rules,
m AS (
  SELECT canonical_vendor_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         max(invoice_date) AS last_date, CAST(year(invoice_date) * 12 + month(invoice_date) - 1 AS BIGINT) AS i
  FROM dated WHERE invoice_date <= DATE '$as_of'
  GROUP BY canonical_vendor_id, date_trunc('month', invoice_date), year(invoice_date), month(invoice_date)
),
u AS (
  SELECT canonical_vendor_id, usual_day FROM (
    SELECT canonical_vendor_id, CAST(d AS INT) AS usual_day,
           row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY n DESC, d) AS rk
    FROM (SELECT canonical_vendor_id, day(last_date) AS d, count(*) AS n FROM m GROUP BY ALL))
  WHERE rk = 1
),
x AS (
  SELECT canonical_vendor_id, i, lag(i, 3) OVER w AS l3, lead(i) OVER w AS nx
  FROM m WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY i)
)
SELECT x.canonical_vendor_id, make_date(i // 12, i % 12 + 1, 1) AS last_active_month,
       make_date((i + 1) // 12, (i + 1) % 12 + 1, 1) AS missed_month,
       CAST((year(DATE '$as_of') * 12 + month(DATE '$as_of') - 1) - i AS INT) AS months_silent,
       u.usual_day
FROM x LEFT JOIN u ON x.canonical_vendor_id = u.canonical_vendor_id
WHERE nx IS NULL AND i - l3 = 3 AND i < year(DATE '$as_of') * 12 + month(DATE '$as_of') - 1
