-- Fact rows and titles first inserted by each load run, with the run's last log time.
WITH g AS (
  SELECT run_id, min(created_at) AS created_at, count(*) AS rows_inserted,
         count(DISTINCT imdb_code) AS titles_inserted
  FROM fact_movie GROUP BY run_id
),
l AS (SELECT run_id, max(timestamp) AS logged_at FROM etl_log GROUP BY run_id)
SELECT g.run_id, g.created_at, l.logged_at, g.rows_inserted, g.titles_inserted
FROM g LEFT JOIN l ON g.run_id = l.run_id
