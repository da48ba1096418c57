WITH docs AS (
    SELECT payload_id, object_key, body,
           CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS is_object
    FROM weather_payloads
), fields AS (
    SELECT payload_id, object_key, body, is_object,
           CASE WHEN is_object THEN json_type(body, '$.name') END AS name_type,
           CASE WHEN is_object THEN json_extract_string(body, '$.name') END AS name,
           CASE WHEN is_object THEN json_extract_string(body, '$._metadata.extraction_timestamp') END AS ts_text,
           CASE WHEN is_object THEN json_extract_string(body, '$.main.humidity') END AS hum,
           CASE WHEN is_object THEN json_extract_string(body, '$.main.pressure') END AS pres
    FROM docs
), classified AS (
    SELECT *,
           CASE WHEN NOT coalesce(is_object, false) THEN 'invalid_json'
                WHEN name_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_name'
                WHEN ts_text IS NULL OR NOT regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$')
                     OR TRY_CAST(ts_text AS TIMESTAMPTZ) IS NULL THEN 'missing_extraction_time'
                WHEN hum IS NOT NULL AND NOT (regexp_full_match(hum, '[+-]?[0-9]+')
                     AND TRY_CAST(hum AS INTEGER) IS NOT NULL) THEN 'bad_humidity'
                WHEN pres IS NOT NULL AND NOT (regexp_full_match(pres, '[+-]?[0-9]+')
                     AND TRY_CAST(pres AS INTEGER) IS NOT NULL) THEN 'bad_pressure'
           END AS reason
    FROM fields
)
SELECT payload_id,
       CAST(round(TRY_CAST(json_extract_string(body, '$.main.temp') AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS temperature,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.main.humidity'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.main.humidity') AS INTEGER) END AS humidity,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.main.pressure'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.main.pressure') AS INTEGER) END AS pressure,
       json_extract_string(body, '$.weather[0].main') AS weather_main,
       json_extract_string(body, '$.weather[0].description') AS weather_description,
       CAST(round(TRY_CAST(json_extract_string(body, '$.wind.speed') AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS wind_speed
FROM classified
WHERE is_object
  AND (hum IS NULL OR (regexp_full_match(hum, '[+-]?[0-9]+') AND TRY_CAST(hum AS INTEGER) IS NOT NULL))
  AND (pres IS NULL OR (regexp_full_match(pres, '[+-]?[0-9]+') AND TRY_CAST(pres AS INTEGER) IS NOT NULL))
