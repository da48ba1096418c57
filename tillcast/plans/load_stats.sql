SELECT 'ods_sales' AS table_name, count(*) AS rows_written FROM receipt_lines WHERE transaction_date >= TIMESTAMP '2024-04-15 00:00:00' AND transaction_date < TIMESTAMP '2024-04-16 00:00:00'
UNION ALL
SELECT 'daily_sales_weather', count(DISTINCT store_id) FROM receipt_lines
WHERE transaction_date >= TIMESTAMP '2024-04-15 00:00:00' AND transaction_date < TIMESTAMP '2024-04-16 00:00:00' AND store_id IN (SELECT store_id FROM shops)
