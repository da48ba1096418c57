WITH recent AS (
    SELECT * FROM mart_snapshot WHERE report_date >= DATE '2024-01-31'
), g AS (
    SELECT city_name, store_name, weather_condition,
           CAST(CAST(CASE WHEN CAST(sum(total_sales) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(total_sales) * 100 AS HUGEINT) + 1 * count(total_sales)) // NULLIF(2 * 1 * count(total_sales), 0)) ELSE (2 * CAST(sum(total_sales) * 100 AS HUGEINT) + 1 * count(total_sales)) // NULLIF(2 * 1 * count(total_sales), 0) END AS DOUBLE) / 100 AS DECIMAL(16,2)) AS avg_daily_sales_rub,
           avg(total_transactions) AS avg_transactions,
           CAST(CAST(CASE WHEN CAST(sum(avg_temperature_c) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(avg_temperature_c) * 100 AS HUGEINT) + 10 * count(avg_temperature_c)) // NULLIF(2 * 10 * count(avg_temperature_c), 0)) ELSE (2 * CAST(sum(avg_temperature_c) * 100 AS HUGEINT) + 10 * count(avg_temperature_c)) // NULLIF(2 * 10 * count(avg_temperature_c), 0) END AS DOUBLE) / 10 AS DECIMAL(5,1)) AS avg_temperature_c,
           count(*) AS days_count,
           CASE WHEN count(*) FILTER (WHERE total_sales IS NOT NULL AND avg_temperature_c IS NOT NULL) < 2
                     OR var_pop(total_sales) FILTER (WHERE avg_temperature_c IS NOT NULL) = 0
                     OR var_pop(avg_temperature_c) FILTER (WHERE total_sales IS NOT NULL) = 0
                THEN NULL
                ELSE greatest(-1.0, least(1.0, corr(total_sales, avg_temperature_c))) END AS r
    FROM recent
    GROUP BY city_name, store_name, weather_condition
    HAVING count(*) >= 5
)
SELECT city_name, store_name, weather_condition, avg_daily_sales_rub, avg_transactions, avg_temperature_c,
       days_count, round(r, 3) AS temp_sales_correlation,
       CASE WHEN r > 0.5 THEN 'strong_positive' WHEN r > 0.2 THEN 'moderate_positive'
            WHEN r < -0.5 THEN 'strong_negative' WHEN r < -0.2 THEN 'moderate_negative'
            ELSE 'weak' END AS correlation_strength,
       CASE WHEN r > 0.3 AND weather_condition = 'Clear' THEN 'stock_up_on_clear_days'
            WHEN r < -0.3 AND weather_condition = 'Rain' THEN 'cut_perishable_orders'
            WHEN abs(r) > 0.7 THEN 'use_weather_in_forecast'
            ELSE 'no_clear_dependency' END AS recommendation
FROM g
ORDER BY city_name, store_name, abs(r) DESC NULLS FIRST
