-- Failed stages followed by successes in the same run.
WITH l AS (SELECT DISTINCT * FROM etl_log),
c AS (
  SELECT f.run_id, f.stage, f.timestamp, f.error_msg,
         (SELECT count(*) FROM l AS s
          WHERE s.run_id = f.run_id AND s.status = 'success' AND s.timestamp > f.timestamp) AS later_successes
  FROM l AS f WHERE f.status = 'failed'
)
SELECT * FROM c WHERE later_successes > 0
