-- Release dates filled down each run's genre rows in (genre_pos, src_pos) order.
WITH k AS (SELECT * FROM staged_titles QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY src_pos DESC) = 1),
g0 AS (
  SELECT *, CAST(0 AS BIGINT) AS genre_pos, genres_genres_0_text AS genre FROM k
  UNION ALL
  SELECT *, CAST(1 AS BIGINT) AS genre_pos, genres_genres_1_text AS genre FROM k
  UNION ALL
  SELECT *, CAST(2 AS BIGINT) AS genre_pos, genres_genres_2_text AS genre FROM k
  UNION ALL
  SELECT *, CAST(3 AS BIGINT) AS genre_pos, genres_genres_3_text AS genre FROM k
  UNION ALL
  SELECT *, CAST(4 AS BIGINT) AS genre_pos, genres_genres_4_text AS genre FROM k
  UNION ALL
  SELECT *, CAST(5 AS BIGINT) AS genre_pos, genres_genres_5_text AS genre FROM k
  UNION ALL
  SELECT *, CAST(6 AS BIGINT) AS genre_pos, genres_genres_6_text AS genre FROM k
),
g AS (
  SELECT * FROM g0 WHERE genre IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, id, genre ORDER BY genre_pos) = 1
)
SELECT run_id, id AS imdb_code, genre_pos, genre,
       last_value(releaseDate_year IGNORE NULLS) OVER w AS release_year,
       last_value(releaseDate_month IGNORE NULLS) OVER w AS release_month,
       last_value(releaseDate_day IGNORE NULLS) OVER w AS release_day
FROM g
WINDOW w AS (PARTITION BY run_id ORDER BY genre_pos, src_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
