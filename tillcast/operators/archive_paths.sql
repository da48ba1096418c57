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
), valid AS (
    SELECT payload_id, object_key, timezone('UTC', TRY_CAST(ts_text AS TIMESTAMPTZ)) AS extraction_timestamp
    FROM classified WHERE reason IS NULL
), parts AS (
    SELECT payload_id, extraction_timestamp,
           strftime(extraction_timestamp, '%Y') AS year, strftime(extraction_timestamp, '%m') AS month,
           strftime(extraction_timestamp, '%d') AS day, strftime(extraction_timestamp, '%H') AS hour,
           nullif(regexp_extract(object_key, 'year=\d{4}/month=\d{2}/day=\d{2}/hour=\d{2}'), '') AS landed_folder
    FROM valid
)
SELECT payload_id, extraction_timestamp, year, month, day, hour,
       'year=' || year || '/month=' || month || '/day=' || day || '/hour=' || hour AS archive_folder,
       landed_folder,
       coalesce('year=' || year || '/month=' || month || '/day=' || day || '/hour=' || hour = landed_folder, false)
           AS same_hour
FROM parts
