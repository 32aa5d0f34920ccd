-- Runs stamped with the newest created_at.
SELECT DISTINCT run_id, created_at
FROM staged_titles
WHERE created_at = (SELECT max(created_at) FROM staged_titles)
