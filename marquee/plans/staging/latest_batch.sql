-- Staging rows of the newest batch, each stored row once.
SELECT DISTINCT ON (run_id, src_pos) *
FROM staged_titles
WHERE created_at = (SELECT max(created_at) FROM staged_titles)
