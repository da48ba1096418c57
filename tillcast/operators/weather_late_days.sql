WITH arrivals AS (
    SELECT CAST(r.extraction_timestamp AS DATE) AS reading_date, min(p.landed_at) AS arrived_at
    FROM (${weather_ingestion_job}) r JOIN weather_payloads p ON p.body = r.raw_json
    GROUP BY r.raw_json, r.extraction_timestamp
)
SELECT reading_date, count(*) AS late_readings, max(arrived_at) AS last_arrived_at
FROM arrivals WHERE arrived_at > reading_date + INTERVAL 25 HOUR
GROUP BY reading_date
