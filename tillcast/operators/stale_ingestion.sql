WITH jobs AS (
    SELECT dag_id,
           coalesce(sum(rows_affected) FILTER (WHERE status = 'SUCCESS'
                        AND log_timestamp >= TIMESTAMP '2024-04-30 23:00:00' - INTERVAL 24 HOUR AND log_timestamp <= TIMESTAMP '2024-04-30 23:00:00'), 0)
               AS rows_loaded,
           max(log_timestamp) FILTER (WHERE status = 'SUCCESS' AND log_timestamp <= TIMESTAMP '2024-04-30 23:00:00') AS last_success_at
    FROM task_events
    GROUP BY dag_id
)
SELECT dag_id, CAST(rows_loaded AS BIGINT) AS rows_loaded, last_success_at FROM jobs WHERE rows_loaded = 0
