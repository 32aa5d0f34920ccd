-- Runs in which a title's rating differs from its previous sighting.
WITH k AS (SELECT * FROM staged_titles QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY src_pos DESC) = 1),
o AS (
  SELECT id, run_id, created_at, ratingsSummary_aggregateRating AS rating,
         lag(ratingsSummary_aggregateRating) OVER w AS previous_rating,
         row_number() OVER w AS nth
  FROM k
  WINDOW w AS (PARTITION BY id ORDER BY created_at, run_id)
)
SELECT id AS imdb_code, run_id, created_at, previous_rating, rating
FROM o
WHERE nth > 1 AND previous_rating IS DISTINCT FROM rating
