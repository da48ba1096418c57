WITH objects AS (
    SELECT DISTINCT body FROM weather_payloads WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), texts AS (
    SELECT body, json_extract_string(body, '$._metadata.extraction_timestamp') AS extracted,
           json_extract_string(body, '$.main.humidity') AS humidity, json_extract_string(body, '$.main.pressure') AS pressure,
           CASE json_type(body, '$.main.humidity') WHEN 'VARCHAR' THEN '[0-9]+' ELSE '-?[0-9]+' END AS humidity_form,
           CASE json_type(body, '$.main.pressure') WHEN 'VARCHAR' THEN '[0-9]+' ELSE '-?[0-9]+' END AS pressure_form
    FROM objects WHERE json_type(body, '$.name') = 'VARCHAR'
)
SELECT sha256(body) AS ingestion_id, json_extract_string(body, '$.name') AS city_name, body AS raw_json,
       CAST(round(TRY_CAST(json_extract_string(body, '$.main.temp') AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS extracted_temperature,
       CAST(humidity AS INTEGER) AS extracted_humidity, CAST(pressure AS INTEGER) AS extracted_pressure,
       json_extract_string(body, '$.weather[0].main') AS weather_main,
       json_extract_string(body, '$.weather[0].description') AS weather_description,
       CAST(round(TRY_CAST(json_extract_string(body, '$.wind.speed') AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) AS wind_speed,
       timezone('UTC', CAST(extracted AS TIMESTAMPTZ)) AS extraction_timestamp,
       TIMESTAMP '2024-05-01 02:00:00' AS ingested_at
FROM texts
WHERE regexp_matches(extracted, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$')
  AND TRY_CAST(extracted AS TIMESTAMPTZ) IS NOT NULL
  AND (humidity IS NULL OR regexp_full_match(humidity, humidity_form))
  AND (pressure IS NULL OR regexp_full_match(pressure, pressure_form))
