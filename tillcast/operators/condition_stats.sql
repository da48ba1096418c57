SELECT city_name, store_name, weather_condition,
       avg(total_sales) AS avg_daily_sales,
       avg(total_transactions) AS avg_transactions,
       avg(avg_temperature_c) AS avg_temperature,
       count(*) AS days_count
FROM mart_snapshot
GROUP BY city_name, store_name, weather_condition
HAVING count(*) >= 5
