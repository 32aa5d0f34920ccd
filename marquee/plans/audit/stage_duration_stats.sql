-- Per stage: runs, failures, and mean, median and longest duration.
SELECT stage, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failures,
       avg(duration_seconds) AS mean_duration, median(duration_seconds) AS median_duration,
       max(duration_seconds) AS max_duration
FROM etl_log
GROUP BY stage
