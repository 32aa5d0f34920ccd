-- Fact rows that match none of their title's current keys while another row of the title does.
WITH s AS (SELECT DISTINCT ON (run_id, src_pos) * FROM staged_titles),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY src_pos DESC) = 1),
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
),
c AS (
  SELECT g.id AS imdb_code, md5(genre) AS genre_id, md5(coalesce(releaseDate_country_text, 'Unknown')) AS country_id,
         md5(coalesce(directors_0_credits_0_name_nameText_text, 'Unknown')) AS director_id
  FROM g
  QUALIFY (g.created_at, g.run_id) = max((g.created_at, g.run_id)) OVER (PARTITION BY g.id)
),
f AS (
  SELECT row_id, imdb_code, genre_id, country_id, director_id,
         EXISTS (SELECT 1 FROM c WHERE c.imdb_code = f.imdb_code AND c.genre_id = f.genre_id
                 AND c.country_id = f.country_id AND c.director_id = f.director_id) AS matches
  FROM fact_movie f
)
SELECT row_id, imdb_code, genre_id, country_id, director_id FROM f
WHERE NOT matches AND imdb_code IN (SELECT imdb_code FROM f WHERE matches)
