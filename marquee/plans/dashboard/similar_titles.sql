-- For every title the ten others with the most similar genre set.
WITH t AS (
  SELECT imdb_code, list_distinct(list(genre_id) FILTER (genre_id IS NOT NULL)) AS genres, round(avg(rating), 6) AS score
  FROM fact_movie WHERE imdb_code IS NOT NULL GROUP BY imdb_code
),
p AS (
  SELECT a.imdb_code, b.imdb_code AS similar_code, b.score,
         len(list_intersect(a.genres, b.genres)) / len(list_distinct(list_concat(a.genres, b.genres))) AS similarity
  FROM t a JOIN t b ON a.imdb_code <> b.imdb_code AND list_has_any(a.genres, b.genres)
)
SELECT imdb_code,
       row_number() OVER (PARTITION BY imdb_code ORDER BY similarity DESC, score DESC NULLS LAST, similar_code) AS rank,
       similar_code, similarity
FROM p QUALIFY rank <= 10
