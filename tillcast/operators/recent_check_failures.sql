SELECT check_name, count(*) AS failures, max(checked_at) AS last_failed_at
FROM check_runs
WHERE passed = false AND checked_at >= TIMESTAMP '2024-04-30 23:00:00' - INTERVAL 10 MINUTE AND checked_at <= TIMESTAMP '2024-04-30 23:00:00'
GROUP BY check_name
