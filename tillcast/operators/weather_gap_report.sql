WITH hours AS (
    SELECT DISTINCT s.city_name, h.hour
    FROM shops s, (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-04-30 23:00:00', INTERVAL 1 HOUR)) AS hour) h
), present AS (
    SELECT DISTINCT coalesce(a.city_name, r.city_name) AS city_name, date_trunc('hour', r.extraction_timestamp) AS hour
    FROM (${weather_ingestion_job}) r LEFT JOIN city_aliases a ON a.alias = r.city_name
), missing AS (
    SELECT city_name, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY city_name ORDER BY hour) AS run
    FROM hours ANTI JOIN present USING (city_name, hour)
)
SELECT city_name, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS missing_hours
FROM missing GROUP BY city_name, run
