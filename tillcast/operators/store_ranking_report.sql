WITH monthly AS (
    SELECT store_id, store_name, city_name, CAST(date_trunc('month', report_date) AS DATE) AS month,
           CAST(sum(total_sales) AS DECIMAL(24,2)) AS monthly_sales,
           CAST(sum(total_transactions) AS BIGINT) AS monthly_transactions,
           CAST(CAST(CASE WHEN CAST(sum(avg_receipt) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(avg_receipt) * 100 AS HUGEINT) + 1 * count(avg_receipt)) // NULLIF(2 * 1 * count(avg_receipt), 0)) ELSE (2 * CAST(sum(avg_receipt) * 100 AS HUGEINT) + 1 * count(avg_receipt)) // NULLIF(2 * 1 * count(avg_receipt), 0) END AS DOUBLE) / 100 AS DECIMAL(12,2)) AS avg_receipt_rub,
           CAST(CAST(CASE WHEN CAST(sum(avg_temperature_c) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(avg_temperature_c) * 100 AS HUGEINT) + 10 * count(avg_temperature_c)) // NULLIF(2 * 10 * count(avg_temperature_c), 0)) ELSE (2 * CAST(sum(avg_temperature_c) * 100 AS HUGEINT) + 10 * count(avg_temperature_c)) // NULLIF(2 * 10 * count(avg_temperature_c), 0) END AS DOUBLE) / 10 AS DECIMAL(5,1)) AS avg_temp_c
    FROM mart_snapshot
    WHERE report_date >= DATE '2024-01-01'
    GROUP BY 1, 2, 3, 4
), w AS (
    SELECT *,
           CAST(rank() OVER (PARTITION BY city_name, month ORDER BY monthly_sales DESC) AS INTEGER) AS city_rank,
           CAST(rank() OVER (PARTITION BY month ORDER BY monthly_sales DESC) AS INTEGER) AS overall_rank,
           lag(monthly_sales) OVER (PARTITION BY store_id ORDER BY month, store_name, city_name) AS prev_sales,
           sum(monthly_sales) OVER (PARTITION BY city_name, month) AS city_sum,
           count(monthly_sales) OVER (PARTITION BY city_name, month) AS city_n,
           max(monthly_sales) OVER (PARTITION BY city_name, month) AS leader_sales
    FROM monthly
)
SELECT month, city_name, store_name, monthly_sales AS monthly_sales_rub, monthly_transactions, avg_receipt_rub,
       city_rank, overall_rank,
       CAST(monthly_sales - prev_sales AS DECIMAL(24,2)) AS sales_change_mom,
       CASE WHEN monthly_sales > prev_sales THEN 'up' WHEN monthly_sales < prev_sales THEN 'down'
            ELSE 'flat' END AS trend,
       CASE WHEN monthly_sales * 5 * city_n > 6 * city_sum THEN 'above'
            WHEN monthly_sales * 5 * city_n < 4 * city_sum THEN 'below' ELSE 'normal' END AS vs_city_avg,
       CAST(CASE WHEN leader_sales = 0 OR leader_sales IS NULL THEN NULL ELSE
           CAST(CAST(CASE WHEN monthly_sales < 0
                THEN -((-2000 * CAST(monthly_sales * 100 AS HUGEINT) + CAST(leader_sales * 100 AS HUGEINT))
                       // (2 * CAST(leader_sales * 100 AS HUGEINT)))
                ELSE (2000 * CAST(monthly_sales * 100 AS HUGEINT) + CAST(leader_sales * 100 AS HUGEINT))
                       // (2 * CAST(leader_sales * 100 AS HUGEINT)) END AS DOUBLE) / 10 AS DECIMAL(8,1)) END AS VARCHAR) || '%' AS pct_of_leader,
       avg_temp_c
FROM w
WHERE month >= DATE '2024-02-01'
ORDER BY month DESC, city_name, monthly_sales DESC
