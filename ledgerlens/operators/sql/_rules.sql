${p}cur AS (
  SELECT invoice_id, invoice_date, due_date, period_start_date, period_end_date,
         total_amount, canonical_vendor_id, received_at
  FROM $invoices
  WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC) = 1
),
${p}dated AS (
  SELECT * FROM ${p}cur WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
),
${p}gaps AS (
  SELECT invoice_id, canonical_vendor_id, invoice_date,
         lag(invoice_date) OVER w AS previous_invoice_date,
         CAST(invoice_date - lag(invoice_date) OVER w AS INT) AS days_passed
  FROM ${p}dated
  WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY invoice_date, invoice_id)
),
${p}r1 AS (
  SELECT invoice_date AS alert_date,
         'First new bill in ' || CAST((days_passed + 15) // 30 AS VARCHAR) || ' months from vendor '
           || canonical_vendor_id AS alert_text,
         'vendor_not_seen_in_a_while' AS alert_type, 'invoice' AS alert_location,
         invoice_id, canonical_vendor_id, days_passed,
         CAST((days_passed + 15) // 30 AS INT) AS months_passed
  FROM ${p}gaps WHERE days_passed > 90
),
${p}line_end AS (
  SELECT invoice_id, max(period_end_date) AS max_line_end_date
  FROM $line_items WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
${p}coverage AS (
  SELECT c.invoice_id, c.canonical_vendor_id, c.invoice_date, c.period_end_date, l.max_line_end_date,
         greatest(c.period_end_date, l.max_line_end_date) AS end_date,
         CAST(greatest(c.period_end_date, l.max_line_end_date) - c.invoice_date AS INT) AS days_ahead,
         c.total_amount
  FROM ${p}cur c LEFT JOIN ${p}line_end l ON c.invoice_id = l.invoice_id
),
${p}r2 AS (
  SELECT invoice_date AS alert_date,
         'Line items from vendor ' || coalesce(canonical_vendor_id, 'unknown')
           || ' in this invoice cover future periods (through ' || CAST(end_date AS VARCHAR) || ')' AS alert_text,
         'accrual_alert' AS alert_type, 'invoice' AS alert_location,
         invoice_id, canonical_vendor_id, end_date, days_ahead
  FROM ${p}coverage WHERE days_ahead > 90
),
${p}monthly AS (
  SELECT canonical_vendor_id, CAST(year(invoice_date) AS INT) AS invoice_year,
         CAST(month(invoice_date) AS INT) AS invoice_month,
         CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) AS spend_cents,
         count(*) AS invoice_count, max(invoice_date) AS last_date
  FROM ${p}dated WHERE isfinite(total_amount)
  GROUP BY canonical_vendor_id, year(invoice_date), month(invoice_date)
),
${p}trailing_frame AS (
  SELECT *, CAST(sum(spend_cents) OVER w AS BIGINT) AS frame_total, count(*) OVER w AS months_in_frame
  FROM ${p}monthly
  WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY last_date
               RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND CURRENT ROW)
),
${p}all_history_frame AS (
  SELECT *, CAST(sum(spend_cents) OVER w AS BIGINT) AS frame_total, count(*) OVER w AS months_in_frame
  FROM ${p}monthly WINDOW w AS (PARTITION BY canonical_vendor_id)
),
${p}trailing_tiers AS (
  SELECT *, CAST(frame_total AS DOUBLE) / months_in_frame AS baseline_cents,
         CASE WHEN spend_cents < 10000 THEN NULL WHEN spend_cents < 100000 THEN 12
              WHEN spend_cents < 1000000 THEN 6 ELSE 3 END AS k2
  FROM ${p}trailing_frame
),
${p}all_history_tiers AS (
  SELECT *, CAST(frame_total AS DOUBLE) / months_in_frame AS baseline_cents,
         CASE WHEN spend_cents < 10000 THEN NULL WHEN spend_cents < 100000 THEN 12
              WHEN spend_cents < 1000000 THEN 6 ELSE 3 END AS k2
  FROM ${p}all_history_frame
),
${p}trailing_fired AS (
  SELECT *, CAST((2 * (CAST(spend_cents AS HUGEINT) * months_in_frame - frame_total) + months_in_frame)
                 // (2 * months_in_frame) AS BIGINT) AS excess_cents,
         CASE WHEN frame_total > 0 THEN
           CAST((200 * (CAST(spend_cents AS HUGEINT) * months_in_frame - frame_total) + frame_total)
                // (2 * CAST(frame_total AS HUGEINT)) AS BIGINT) END AS percent
  FROM ${p}trailing_tiers
  WHERE k2 IS NOT NULL AND 2 * CAST(spend_cents AS HUGEINT) * months_in_frame >= k2 * CAST(frame_total AS HUGEINT)
),
${p}all_history_fired AS (
  SELECT *, CAST((2 * (CAST(spend_cents AS HUGEINT) * months_in_frame - frame_total) + months_in_frame)
                 // (2 * months_in_frame) AS BIGINT) AS excess_cents,
         CASE WHEN frame_total > 0 THEN
           CAST((200 * (CAST(spend_cents AS HUGEINT) * months_in_frame - frame_total) + frame_total)
                // (2 * CAST(frame_total AS HUGEINT)) AS BIGINT) END AS percent
  FROM ${p}all_history_tiers
  WHERE k2 IS NOT NULL AND 2 * CAST(spend_cents AS HUGEINT) * months_in_frame >= k2 * CAST(frame_total AS HUGEINT)
),
${p}r3 AS (
  SELECT last_date AS alert_date,
         'Monthly spend with ' || canonical_vendor_id || ' is $$' || CAST(excess_cents // 100 AS VARCHAR) || '.'
           || lpad(CAST(excess_cents % 100 AS VARCHAR), 2, '0')
           || coalesce(' (' || CAST(percent AS VARCHAR) || '%)', '') || ' higher than average' AS alert_text,
         'large_month_increase_mtd' AS alert_type, 'vendor' AS alert_location,
         CAST(NULL AS VARCHAR) AS invoice_id, canonical_vendor_id, invoice_year, invoice_month,
         spend_cents, baseline_cents, excess_cents, percent
  FROM ${p}trailing_fired
),
${p}r3_all AS (
  SELECT last_date AS alert_date,
         'Monthly spend with ' || canonical_vendor_id || ' is $$' || CAST(excess_cents // 100 AS VARCHAR) || '.'
           || lpad(CAST(excess_cents % 100 AS VARCHAR), 2, '0')
           || coalesce(' (' || CAST(percent AS VARCHAR) || '%)', '') || ' higher than average' AS alert_text,
         'large_month_increase_mtd' AS alert_type, 'vendor' AS alert_location,
         CAST(NULL AS VARCHAR) AS invoice_id, canonical_vendor_id, invoice_year, invoice_month,
         spend_cents, baseline_cents, excess_cents, percent
  FROM ${p}all_history_fired
),
${p}months AS (
  SELECT canonical_vendor_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         max(invoice_date) AS last_date,
         CAST(year(invoice_date) * 12 + month(invoice_date) - 1 AS BIGINT) AS i
  FROM ${p}dated
  GROUP BY canonical_vendor_id, date_trunc('month', invoice_date), year(invoice_date), month(invoice_date)
),
${p}usual AS (
  SELECT canonical_vendor_id, usual_day, usual_day_months, active_months FROM (
    SELECT canonical_vendor_id, CAST(d AS INT) AS usual_day, n AS usual_day_months,
           CAST(sum(n) OVER (PARTITION BY canonical_vendor_id) AS BIGINT) AS active_months,
           row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY n DESC, d) AS rk
    FROM (SELECT canonical_vendor_id, day(last_date) AS d, count(*) AS n FROM ${p}months
          GROUP BY canonical_vendor_id, day(last_date)))
  WHERE rk = 1
),
${p}month_runs AS (
  SELECT canonical_vendor_id, i, lag(i, 3) OVER w AS l3, lead(i) OVER w AS nx,
         i - row_number() OVER w AS grp
  FROM ${p}months WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY i)
),
${p}month_breaks AS (
  SELECT canonical_vendor_id,
         make_date(i // 12, i % 12 + 1, 1) AS run_end_month,
         make_date((i + 1) // 12, (i + 1) % 12 + 1, 1) AS missed_month,
         make_date(nx // 12, nx % 12 + 1, 1) AS next_active_month,
         CAST(run_len AS INT) AS run_months
  FROM (SELECT *, count(*) OVER (PARTITION BY canonical_vendor_id, grp) AS run_len FROM ${p}month_runs)
  WHERE i - l3 = 3 AND nx - i > 1
),
${p}missed AS (
  SELECT b.canonical_vendor_id, b.missed_month, CAST(day(last_day(b.missed_month)) AS INT) AS days_in_month,
         u.usual_day
  FROM ${p}month_breaks b LEFT JOIN ${p}usual u ON b.canonical_vendor_id = u.canonical_vendor_id
),
${p}missed_days AS (
  SELECT canonical_vendor_id, missed_month, usual_day,
         CAST(unnest(generate_series(CAST(missed_month AS TIMESTAMP), CAST(last_day(missed_month) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM ${p}missed
),
${p}r4 AS (
  SELECT day AS alert_date,
         canonical_vendor_id || ' usually bills on day ' || CAST(usual_day AS VARCHAR)
           || ' of the month; no invoice received as of ' || CAST(day AS VARCHAR) AS alert_text,
         'no_invoice_received' AS alert_type, 'vendor' AS alert_location,
         CAST(NULL AS VARCHAR) AS invoice_id, canonical_vendor_id, usual_day, missed_month
  FROM ${p}missed_days
),
${p}quarters AS (
  SELECT DISTINCT canonical_vendor_id, CAST(year(invoice_date) * 4 + quarter(invoice_date) - 1 AS BIGINT) AS i
  FROM ${p}dated
),
${p}quarter_runs AS (
  SELECT canonical_vendor_id, i, lag(i, 2) OVER w AS l2, lead(i) OVER w AS nx,
         i - row_number() OVER w AS grp
  FROM ${p}quarters WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY i)
),
${p}quarter_breaks AS (
  SELECT canonical_vendor_id,
         make_date(i // 4, (i % 4) * 3 + 1, 1) AS run_end_quarter,
         make_date((i + 1) // 4, ((i + 1) % 4) * 3 + 1, 1) AS missed_quarter,
         make_date(nx // 4, (nx % 4) * 3 + 1, 1) AS next_active_quarter,
         CAST(run_len AS INT) AS run_quarters
  FROM (SELECT *, count(*) OVER (PARTITION BY canonical_vendor_id, grp) AS run_len FROM ${p}quarter_runs)
  WHERE i - l2 = 2 AND nx - i > 1
),
${p}r5 AS (
  SELECT missed_quarter AS alert_date,
         canonical_vendor_id || ' usually bills every quarter; no invoice received for the quarter starting '
           || CAST(missed_quarter AS VARCHAR) AS alert_text,
         'no_quarterly_invoice_received' AS alert_type, 'vendor' AS alert_location,
         CAST(NULL AS VARCHAR) AS invoice_id, canonical_vendor_id
  FROM ${p}quarter_breaks
),
${p}feed_body AS (
  SELECT alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id FROM ${p}r1
  UNION ALL
  SELECT alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id FROM ${p}r2
  UNION ALL
  SELECT alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id FROM ${p}r3
  UNION ALL
  SELECT alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id FROM ${p}r4
),
${p}feed AS (
  SELECT sha256(concat_ws(':', coalesce(alert_type, ''), coalesce(canonical_vendor_id, ''),
                          coalesce(invoice_id, ''), coalesce(CAST(alert_date AS VARCHAR), ''))) AS alert_id,
         alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id
  FROM ${p}feed_body
),
${p}feed_with_quarterly AS (
  SELECT * FROM ${p}feed
  UNION ALL
  SELECT sha256(concat_ws(':', coalesce(alert_type, ''), coalesce(canonical_vendor_id, ''),
                          coalesce(invoice_id, ''), coalesce(CAST(alert_date AS VARCHAR), ''))) AS alert_id,
         alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id
  FROM ${p}r5
)
