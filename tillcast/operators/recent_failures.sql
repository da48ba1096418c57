WITH failed AS (
    SELECT * FROM task_events
    WHERE status = 'FAILED' AND log_timestamp >= TIMESTAMP '2024-04-30 23:00:00' - INTERVAL 5 MINUTE AND log_timestamp <= TIMESTAMP '2024-04-30 23:00:00'
)
SELECT 'critical' AS level, dag_id, CAST(NULL AS VARCHAR) AS task_id, count(*) AS failures
FROM failed GROUP BY dag_id
UNION ALL
SELECT 'warning' AS level, dag_id, task_id, count(*) AS failures
FROM failed GROUP BY dag_id, task_id
