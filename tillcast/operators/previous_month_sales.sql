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
), prev AS (
    SELECT store_id, store_name, city_name, month, monthly_sales,
           lag(monthly_sales) OVER (PARTITION BY store_id ORDER BY month, store_name, city_name) AS prev_month_sales
    FROM monthly
)
SELECT store_id, store_name, city_name, month, monthly_sales, prev_month_sales,
       CAST(monthly_sales - prev_month_sales AS DECIMAL(25,2)) AS sales_change_mom,
       CASE WHEN monthly_sales > prev_month_sales THEN 'up'
            WHEN monthly_sales < prev_month_sales THEN 'down' ELSE 'flat' END AS trend
FROM prev
