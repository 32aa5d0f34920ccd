-- Per run: stamp, rows, distinct titles and titles without any genre.
WITH s AS (SELECT DISTINCT ON (run_id, src_pos) * FROM staged_titles),
t AS (
  SELECT run_id, id, max(created_at) AS created_at, count(*) AS n,
         bool_or(coalesce(genres_genres_0_text, genres_genres_1_text, genres_genres_2_text, genres_genres_3_text, genres_genres_4_text, genres_genres_5_text, genres_genres_6_text) IS NOT NULL) AS has_genre
  FROM s GROUP BY run_id, id
)
SELECT run_id, max(created_at) AS created_at, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS title_count, count(*) FILTER (WHERE NOT has_genre) AS no_genre_titles
FROM t GROUP BY run_id
