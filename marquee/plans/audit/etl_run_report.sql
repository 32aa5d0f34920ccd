-- Per run: log span, stages, failures, overall status and total time.
SELECT run_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS stages,
       count(*) FILTER (WHERE status = 'failed') AS failed_stages,
       CASE WHEN count(*) FILTER (WHERE status = 'failed') > 0 THEN 'failed' ELSE 'success' END AS run_status,
       sum(duration_seconds) AS total_duration
FROM etl_log
GROUP BY run_id
