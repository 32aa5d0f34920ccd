-- Staged rows with a runtime under one minute or over ten hours.
WITH s AS (SELECT DISTINCT ON (run_id, src_pos) run_id, src_pos, id, runtime_seconds FROM staged_titles)
SELECT run_id, src_pos, id AS imdb_code, runtime_seconds
FROM s
WHERE runtime_seconds / 60 < 1 OR runtime_seconds / 60 > 600
