SELECT CAST(transaction_date AS DATE) AS sale_date,
       count(*) AS late_lines,
       max(_imported_at) AS last_imported_at,
       count(DISTINCT _batch_id) AS batches
FROM receipt_lines
WHERE _imported_at IS NOT NULL
  AND _imported_at > CAST(CAST(transaction_date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR
GROUP BY 1
