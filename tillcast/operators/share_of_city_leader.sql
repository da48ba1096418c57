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
), w AS (
    SELECT store_id, store_name, city_name, month, monthly_sales, max(monthly_sales) OVER (PARTITION BY city_name, month) AS leader_sales
    FROM monthly
), p AS (
    SELECT store_id, store_name, city_name, month, leader_sales, CASE WHEN leader_sales = 0 OR leader_sales IS NULL THEN NULL ELSE
           CAST(CAST(CASE WHEN monthly_sales < 0
                THEN -((-2000 * CAST(monthly_sales * 100 AS HUGEINT) + CAST(leader_sales * 100 AS HUGEINT))
                       // (2 * CAST(leader_sales * 100 AS HUGEINT)))
                ELSE (2000 * CAST(monthly_sales * 100 AS HUGEINT) + CAST(leader_sales * 100 AS HUGEINT))
                       // (2 * CAST(leader_sales * 100 AS HUGEINT)) END AS DOUBLE) / 10 AS DECIMAL(8,1)) END AS pct_of_leader
    FROM w
)
SELECT store_id, store_name, city_name, month, leader_sales, pct_of_leader, CAST(pct_of_leader AS VARCHAR) || '%' AS pct_label
FROM p
