WITH days AS (
    SELECT m.store_id, m.total_sales, w.total_precipitation AS precipitation,
           CASE WHEN w.total_precipitation > 0 THEN CAST(m.total_sales * 100 AS HUGEINT) END AS wet_cents,
           CASE WHEN w.total_precipitation = 0 THEN CAST(m.total_sales * 100 AS HUGEINT) END AS dry_cents
    FROM mart_snapshot m JOIN (${precipitation_fill_job}) w ON w.date = m.report_date AND w.city_name = m.city_name
    WHERE w.total_precipitation IS NOT NULL
)
SELECT store_id, count(wet_cents) AS wet_days, count(dry_cents) AS dry_days,
       CAST((2 * sum(wet_cents) + count(wet_cents)) // nullif(2 * count(wet_cents), 0) AS DECIMAL(18,0)) / 100 AS avg_sales_wet,
       CAST((2 * sum(dry_cents) + count(dry_cents)) // nullif(2 * count(dry_cents), 0) AS DECIMAL(18,0)) / 100 AS avg_sales_dry,
       CASE WHEN min(total_sales) < max(total_sales) AND min(precipitation) < max(precipitation)
            THEN corr(total_sales, precipitation) END AS precipitation_correlation
FROM days GROUP BY store_id
