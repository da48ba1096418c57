WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
), daily AS (
    SELECT CAST(transaction_date AS DATE) AS report_date, store_id,
           CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_sales,
           CAST(count(DISTINCT transaction_id) AS INTEGER) AS total_transactions,
           CAST(CAST(CASE WHEN CAST(sum(total_amount) * 100 AS HUGEINT) < 0 THEN -((-2 * CAST(sum(total_amount) * 100 AS HUGEINT) + 1 * count(total_amount)) // NULLIF(2 * 1 * count(total_amount), 0)) ELSE (2 * CAST(sum(total_amount) * 100 AS HUGEINT) + 1 * count(total_amount)) // NULLIF(2 * 1 * count(total_amount), 0) END AS DOUBLE) / 100 AS DECIMAL(10,2)) AS avg_receipt,
           CAST(count(DISTINCT product_id) AS INTEGER) AS unique_products_sold
    FROM clean
    WHERE store_id IN (SELECT store_id FROM shops) AND transaction_date >= TIMESTAMP '2024-04-15 00:00:00' AND transaction_date < TIMESTAMP '2024-04-16 00:00:00'
    GROUP BY 1, 2
), new AS (
    SELECT d.*, s.city_id, s.city_name, s.store_name FROM daily d JOIN shops s ON s.store_id = d.store_id
)
SELECT coalesce(m.report_date, n.report_date) AS report_date,
       CASE WHEN m.store_id IS NULL THEN n.city_id ELSE m.city_id END AS city_id,
       CASE WHEN m.store_id IS NULL THEN n.city_name ELSE m.city_name END AS city_name,
       coalesce(m.store_id, n.store_id) AS store_id,
       CASE WHEN m.store_id IS NULL THEN n.store_name ELSE m.store_name END AS store_name,
       CASE WHEN n.store_id IS NULL THEN m.total_sales ELSE n.total_sales END AS total_sales,
       CASE WHEN n.store_id IS NULL THEN m.total_transactions ELSE n.total_transactions END AS total_transactions,
       CASE WHEN m.store_id IS NULL THEN n.avg_receipt ELSE m.avg_receipt END AS avg_receipt,
       CASE WHEN m.store_id IS NULL THEN n.unique_products_sold ELSE m.unique_products_sold END AS unique_products_sold,
       CASE WHEN m.store_id IS NULL THEN 'undetermined' ELSE m.top_category END AS top_category,
       m.avg_temperature_c, m.min_temperature_c, m.max_temperature_c, m.avg_humidity, m.precipitation_mm,
       m.weather_condition,
       CASE WHEN m.store_id IS NULL THEN TIMESTAMP '2024-05-01 02:00:00' ELSE m.etl_created_at END AS etl_created_at,
       CASE WHEN n.store_id IS NULL THEN m.etl_updated_at ELSE TIMESTAMP '2024-05-01 02:00:00' END AS etl_updated_at
FROM mart_snapshot m FULL OUTER JOIN new n ON m.report_date = n.report_date AND m.store_id = n.store_id
