WITH $invoice_csv, $line_item_csv_li,
file_lines AS (
  SELECT 'invoice' AS source, file_name, line_number, file_received_at, status FROM checked
  UNION ALL
  SELECT 'line_item' AS source, file_name, line_number, file_received_at, status FROM li_checked
)
SELECT source, file_name, max(file_received_at) AS file_received_at, count(*) AS line_count,
       count(*) FILTER (WHERE status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE status = 'header') AS header_lines,
       coalesce(bool_or(line_number = 1 AND status = 'header'), false) AS header_first,
       count(*) FILTER (WHERE status = 'valid') AS valid_rows,
       count(*) FILTER (WHERE status = 'field_count') AS field_count_rows,
       count(*) FILTER (WHERE status = 'missing_invoice_id') AS missing_invoice_id_rows,
       count(*) FILTER (WHERE status = 'bad_date') AS bad_date_rows,
       count(*) FILTER (WHERE status = 'bad_amount') AS bad_amount_rows
FROM file_lines GROUP BY source, file_name
