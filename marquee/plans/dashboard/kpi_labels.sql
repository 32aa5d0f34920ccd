-- Display labels of the Thriller headline numbers.
WITH k AS (
  SELECT count(DISTINCT f.imdb_code) AS total_movies,
         avg(f.rating) AS average_rating,
         avg(f.runtime) AS average_runtime,
         sum(f.votecount) AS total_votes
  FROM fact_movie f
  JOIN dim_genre g ON f.genre_id = g.genre_id
  WHERE g.genre = 'Thriller'
)
SELECT CAST(total_movies AS VARCHAR) AS movies_label,
       CASE WHEN average_rating IS NOT NULL THEN printf('%.1f', round(average_rating, 1)) END AS rating_label,
       CASE WHEN average_runtime IS NOT NULL THEN CAST(CAST(round(average_runtime) AS BIGINT) AS VARCHAR) || ' min' END AS runtime_label,
       CASE WHEN total_votes IS NOT NULL THEN printf('%.2f', round(total_votes / 1000000.0, 2)) || 'M' END AS votes_label
FROM k
