${p}lines AS (
  SELECT file_name, line_number, file_received_at, line, regexp_replace(line, '\r$$', '') AS t
  FROM $lines
),
${p}split AS (
  SELECT *,
         list_transform(regexp_extract_all(',' || t, ',((?:[^,"]|"[^"]*"|"[^"]*$$)*)', 1),
                        lambda x: CASE WHEN regexp_matches(x, '(?s)^".*"$$') THEN replace(x[2:-2], '""', '"') ELSE x END)
           AS fields
  FROM ${p}lines
),
${p}scan AS (
  SELECT file_name, line_number,
         nullif(fields[1], '') AS invoice_id,
         CASE WHEN (regexp_matches(nullif(fields[2], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(nullif(fields[2], ''), '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(nullif(fields[2], ''), '%Y-%m-%d') AS DATE) END AS invoice_date,
         CASE WHEN (regexp_matches(nullif(fields[3], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(nullif(fields[3], ''), '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(nullif(fields[3], ''), '%Y-%m-%d') AS DATE) END AS due_date,
         CASE WHEN (regexp_matches(nullif(fields[4], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(nullif(fields[4], ''), '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(nullif(fields[4], ''), '%Y-%m-%d') AS DATE) END AS period_start_date,
         CASE WHEN (regexp_matches(nullif(fields[5], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(nullif(fields[5], ''), '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(nullif(fields[5], ''), '%Y-%m-%d') AS DATE) END AS period_end_date,
         CASE WHEN regexp_matches(nullif(fields[6], ''), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$$') THEN TRY_CAST(nullif(fields[6], '') AS DOUBLE) END AS total_amount,
         nullif(fields[7], '') AS canonical_vendor_id,
         file_received_at
  FROM ${p}split WHERE line_number <> 1 AND t <> ''
),
${p}kinds AS (
  SELECT *,
         CASE WHEN t = '' THEN 'blank'
              WHEN lower(replace(CASE WHEN starts_with(t, chr(65279)) THEN t[2:] ELSE t END, ' ', ''))
                   = 'invoice_id,invoice_date,due_date,period_start_date,period_end_date,total_amount,canonical_vendor_id' THEN 'header'
              WHEN len(fields) <> 7 THEN 'field_count'
              WHEN trim(fields[1]) = '' THEN 'missing_invoice_id'
              WHEN (trim(fields[2]) <> '' AND NOT (regexp_matches(trim(fields[2]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(trim(fields[2]), '%Y-%m-%d') IS NOT NULL)) OR (trim(fields[3]) <> '' AND NOT (regexp_matches(trim(fields[3]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(trim(fields[3]), '%Y-%m-%d') IS NOT NULL)) OR (trim(fields[4]) <> '' AND NOT (regexp_matches(trim(fields[4]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(trim(fields[4]), '%Y-%m-%d') IS NOT NULL)) OR (trim(fields[5]) <> '' AND NOT (regexp_matches(trim(fields[5]), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(trim(fields[5]), '%Y-%m-%d') IS NOT NULL)) THEN 'bad_date'
              WHEN (trim(fields[6]) <> '' AND NOT regexp_matches(trim(fields[6]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$$')) THEN 'bad_amount'
              ELSE 'valid' END AS status
  FROM ${p}split
),
${p}checked AS (
  SELECT file_name, line_number, file_received_at, line, status,
         CASE WHEN status = 'valid' THEN nullif(trim(fields[1]), '') END AS invoice_id,
         CASE WHEN (regexp_matches(CASE WHEN status = 'valid' THEN nullif(trim(fields[2]), '') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[2]), '') END, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[2]), '') END, '%Y-%m-%d') AS DATE) END AS invoice_date,
         CASE WHEN (regexp_matches(CASE WHEN status = 'valid' THEN nullif(trim(fields[3]), '') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[3]), '') END, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[3]), '') END, '%Y-%m-%d') AS DATE) END AS due_date,
         CASE WHEN (regexp_matches(CASE WHEN status = 'valid' THEN nullif(trim(fields[4]), '') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[4]), '') END, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[4]), '') END, '%Y-%m-%d') AS DATE) END AS period_start_date,
         CASE WHEN (regexp_matches(CASE WHEN status = 'valid' THEN nullif(trim(fields[5]), '') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$') AND try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[5]), '') END, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(CASE WHEN status = 'valid' THEN nullif(trim(fields[5]), '') END, '%Y-%m-%d') AS DATE) END AS period_end_date,
         CASE WHEN regexp_matches(CASE WHEN status = 'valid' THEN nullif(trim(fields[6]), '') END, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$$') THEN TRY_CAST(CASE WHEN status = 'valid' THEN nullif(trim(fields[6]), '') END AS DOUBLE) END AS total_amount,
         CASE WHEN status = 'valid' THEN nullif(trim(fields[7]), '') END AS canonical_vendor_id
  FROM ${p}kinds
)
