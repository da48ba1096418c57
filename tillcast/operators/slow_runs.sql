WITH runs AS (
    SELECT dag_id, execution_date, min(log_timestamp) AS started_at,
           max(log_timestamp) FILTER (WHERE status IN ('SUCCESS', 'FAILED', 'WARNING')) AS end_at
    FROM task_events
    WHERE log_timestamp <= TIMESTAMP '2024-04-30 23:00:00'
    GROUP BY dag_id, execution_date
), d AS (
    SELECT dag_id, execution_date, started_at, coalesce(end_at, TIMESTAMP '2024-04-30 23:00:00') AS ended_at, end_at IS NULL AS is_open
    FROM runs
)
SELECT dag_id, execution_date, started_at, ended_at,
       CAST(floor(date_diff('microsecond', started_at, ended_at) / 1000000) AS BIGINT) AS duration_seconds,
       is_open
FROM d
WHERE date_diff('microsecond', started_at, ended_at) > 3600000000
