WITH documents AS (
    SELECT DISTINCT fetched_at, body FROM forecast_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.city.name') = 'VARCHAR'
      AND json_type(body, '$.list') = 'ARRAY'
), slots AS (
    SELECT fetched_at, json_extract_string(body, '$.city.name') AS city_name, unnest(json_extract(body, '$.list[*]')) AS slot
    FROM documents
), volumes AS (
    SELECT coalesce(a.city_name, s.city_name) AS city_name, CAST(json_extract(slot, '$.dt') AS BIGINT) AS dt, fetched_at,
           CASE WHEN json_type(slot, '$.rain.3h') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(slot, '$.rain.3h') AS DECIMAL(20,6)) ELSE 0 END
         + CASE WHEN json_type(slot, '$.snow.3h') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(slot, '$.snow.3h') AS DECIMAL(20,6)) ELSE 0 END AS volume
    FROM slots s LEFT JOIN city_aliases a ON a.alias = s.city_name
    WHERE json_type(slot, '$.dt') IN ('UBIGINT', 'BIGINT')
), latest AS (
    SELECT city_name, dt, volume FROM volumes
    QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY fetched_at DESC, volume DESC) = 1
), daily AS (
    SELECT city_name, CAST(make_timestamp(dt * 1000000) AS DATE) AS date, round(sum(volume), 2) AS precipitation
    FROM latest GROUP BY ALL
)
SELECT w.* EXCLUDE (etl_created_at) REPLACE (CAST(CASE WHEN p.date IS NOT NULL THEN w.total_precipitation
                                                       ELSE coalesce(d.precipitation, 0) END AS DECIMAL(6,2)) AS total_precipitation)
FROM (${weather_daily_rollup_job}) w
LEFT JOIN (SELECT DISTINCT date, city_name FROM weather_daily_prior) p ON p.date = w.date AND p.city_name = w.city_name
LEFT JOIN daily d ON d.date = w.date AND d.city_name = w.city_name
