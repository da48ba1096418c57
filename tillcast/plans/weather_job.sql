WITH daily AS (
    ${weather_daily_rollup_job}
), documents AS (
    SELECT DISTINCT body FROM weather_payloads p JOIN (${extract_weather_fields}) f ON f.payload_id = p.payload_id
    WHERE json_type(body, '$.name') = 'VARCHAR'
      AND regexp_matches(json_extract_string(body, '$._metadata.extraction_timestamp'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$')
      AND TRY_CAST(json_extract_string(body, '$._metadata.extraction_timestamp') AS TIMESTAMPTZ) IS NOT NULL
), counts AS (
    SELECT coalesce(a.city_name, json_extract_string(body, '$.name')) AS city_name,
           CAST(timezone('UTC', CAST(json_extract_string(body, '$._metadata.extraction_timestamp') AS TIMESTAMPTZ)) AS DATE) AS date,
           count(*) AS n
    FROM documents LEFT JOIN city_aliases a ON a.alias = json_extract_string(body, '$.name')
    GROUP BY 1, 2
)
SELECT d.* EXCLUDE (etl_created_at), coalesce(c.n, 0) AS archived_documents,
       CASE WHEN d.date >= DATE '2024-03-31' THEN coalesce(c.n, 0) ELSE 0 END AS staged_readings
FROM daily d LEFT JOIN counts c ON c.date = d.date AND c.city_name = d.city_name
