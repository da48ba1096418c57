SELECT log_id, dag_id, task_id, execution_date, status, rows_affected, error_message, log_timestamp
FROM task_events
WHERE dag_id IS NOT NULL AND task_id IS NOT NULL AND execution_date IS NOT NULL
  AND status IN ('STARTED', 'SUCCESS', 'FAILED', 'WARNING')
