WITH $rules
SELECT canonical_vendor_id,
       list(month ORDER BY month) AS months,
       list(last_date ORDER BY month) AS last_dates,
       list_sort(list(DISTINCT CAST(date_trunc('quarter', month) AS DATE))) AS quarters,
       CAST(count(*) AS INT) AS month_count
FROM months GROUP BY canonical_vendor_id
