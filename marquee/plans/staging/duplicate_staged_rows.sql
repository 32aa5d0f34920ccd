-- (run_id, src_pos) pairs stored more than once.
SELECT run_id, src_pos, count(*) AS copies
FROM staged_titles
GROUP BY run_id, src_pos
HAVING count(*) > 1
