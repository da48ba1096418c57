WITH monthly AS (
    SELECT store_id, store_name, city_name, CAST(date_trunc('month', report_date) AS DATE) AS month,
           CAST(sum(total_sales) AS DECIMAL(24,2)) AS monthly_sales,
           CAST(sum(total_transactions) AS BIGINT) AS monthly_transactions,
           CAST(sum(precipitation_mm) AS DECIMAL(16,2)) AS total_precipitation,
           avg(avg_receipt) AS avg_monthly_receipt,
           avg(unique_products_sold) AS avg_unique_products,
           avg(avg_temperature_c) AS avg_monthly_temp,
           count(DISTINCT weather_condition) AS weather_variety
    FROM mart_snapshot
    GROUP BY 1, 2, 3, 4
)
SELECT store_id, store_name, city_name, month, monthly_sales,
       CAST(rank() OVER (PARTITION BY city_name, month ORDER BY monthly_sales DESC) AS INTEGER) AS city_rank
FROM monthly
