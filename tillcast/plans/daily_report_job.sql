SELECT report_date, city_name, store_name, total_sales, total_transactions, avg_receipt,
       avg_temperature_c, weather_condition
FROM mart_snapshot
WHERE report_date = DATE '2024-04-15'
ORDER BY city_name NULLS LAST, store_name NULLS LAST
