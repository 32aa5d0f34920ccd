-- Five codes with the highest summed rating over all genres, shown by title.
WITH r AS (
  SELECT f.imdb_code, f.rating, f.release_year
  FROM fact_movie f
  JOIN dim_genre g ON f.genre_id = g.genre_id
),
picked AS (
  SELECT imdb_code, sum(rating) AS score
  FROM r WHERE imdb_code IS NOT NULL
  GROUP BY imdb_code
  ORDER BY score DESC NULLS LAST, imdb_code
  LIMIT 5
),
s AS (
  SELECT d.title, sum(r.rating) AS rating_sum
  FROM r
  JOIN picked p ON r.imdb_code = p.imdb_code
  JOIN dim_details d ON r.imdb_code = d.imdb_code
  GROUP BY d.title
)
SELECT CAST(row_number() OVER (ORDER BY rating_sum DESC NULLS LAST, title) AS BIGINT) AS rank, title, rating_sum
FROM s
