WITH documents AS (
    SELECT DISTINCT fetched_at, body FROM forecast_payloads
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.city.name') = 'VARCHAR' AND json_type(body, '$.list') = 'ARRAY' END
), slots AS (
    SELECT fetched_at, json_extract_string(body, '$.city.name') AS name, unnest(json_extract(body, '$.list[*]')) AS slot FROM documents
), typed AS (
    SELECT coalesce(a.city_name, s.name) AS city_name, fetched_at, CAST(slot ->> '$.dt' AS BIGINT) AS dt, CAST(slot ->> '$.main.temp' AS DOUBLE) AS temperature
    FROM slots s LEFT JOIN city_aliases a ON a.alias = s.name
    WHERE json_type(slot, '$.dt') IN ('UBIGINT', 'BIGINT') AND json_type(slot, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), actual AS (
    SELECT coalesce(a.city_name, r.city_name) AS city_name, floor(epoch(extraction_timestamp) / 3600) AS hour, avg(CAST(extracted_temperature AS DOUBLE)) AS actual
    FROM (${weather_ingestion_job}) r LEFT JOIN city_aliases a ON a.alias = r.city_name
    WHERE extracted_temperature IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT t.city_name, CAST(floor((dt - epoch(fetched_at)) / 3600) AS INTEGER) AS hours_ahead, temperature - actual AS error
    FROM typed t JOIN actual a ON a.city_name = t.city_name AND a.hour = floor(dt / 3600)
    WHERE dt >= epoch(fetched_at)
)
SELECT city_name, hours_ahead, count(*) AS slots, round(avg(error), 6) AS mean_error, round(avg(abs(error)), 6) AS mean_absolute_error
FROM compared GROUP BY city_name, hours_ahead
