WITH readings AS (
    SELECT coalesce(a.city_name, r.city_name) AS city, extraction_timestamp AS read_at, extracted_temperature AS temperature, weather_main
    FROM (${weather_ingestion_job}) r LEFT JOIN city_aliases a ON a.alias = r.city_name
    QUALIFY row_number() OVER (PARTITION BY city, extraction_timestamp ORDER BY encode(raw_json)) = 1
), lines AS (
    SELECT c.transaction_id, c.store_id, c.product_id, c.transaction_date, c.total_amount, s.city_name
    FROM (${clean_sales}) c JOIN shops s ON s.store_id = c.store_id
)
SELECT l.*, CASE WHEN read_at >= transaction_date - INTERVAL 3 HOUR THEN read_at END AS read_at,
       CASE WHEN read_at >= transaction_date - INTERVAL 3 HOUR THEN temperature END AS temperature,
       CASE WHEN read_at >= transaction_date - INTERVAL 3 HOUR THEN weather_main END AS weather_main
FROM lines l ASOF LEFT JOIN readings r ON r.city = l.city_name AND l.transaction_date >= r.read_at
