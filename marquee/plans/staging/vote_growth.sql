-- Per title: runs seen, votes at the first and last sighting, and the change.
WITH k AS (SELECT * FROM staged_titles QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY src_pos DESC) = 1),
o AS (
  SELECT id, run_id, ratingsSummary_voteCount AS v,
         row_number() OVER (PARTITION BY id ORDER BY created_at, run_id) AS a,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC, run_id DESC) AS z,
         count(*) OVER (PARTITION BY id) AS runs_seen
  FROM k
)
SELECT f.id AS imdb_code, f.runs_seen, f.run_id AS first_run_id, f.v AS first_votes,
       l.run_id AS last_run_id, l.v AS last_votes, l.v - f.v AS vote_change
FROM o AS f JOIN o AS l ON f.id = l.id AND f.a = 1 AND l.z = 1
