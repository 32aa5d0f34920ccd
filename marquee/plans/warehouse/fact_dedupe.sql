-- One fact row per complete key: the earliest created, then the smallest row id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY imdb_code, country_id, director_id, genre_id
                               ORDER BY created_at, row_id) AS rn
  FROM fact_movie
  WHERE imdb_code IS NOT NULL AND country_id IS NOT NULL AND director_id IS NOT NULL AND genre_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM fact_movie
WHERE imdb_code IS NULL OR country_id IS NULL OR director_id IS NULL OR genre_id IS NULL
