-- dim_details after overwriting the newest batch's codes and adding new ones.
WITH b AS (SELECT * FROM staged_titles WHERE created_at = (SELECT max(created_at) FROM staged_titles)),
k AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_pos DESC, run_id DESC) = 1),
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
  QUALIFY row_number() OVER (PARTITION BY created_at, id, genre ORDER BY genre_pos) = 1
),
st AS (SELECT avg(ratingsSummary_aggregateRating) AS fr, median(runtime_seconds / 60) AS fru FROM g),
bm AS (
  SELECT productionBudget_budget_currency AS c FROM g WHERE productionBudget_budget_currency IS NOT NULL
  GROUP BY c ORDER BY count(*) DESC, c LIMIT 1
),
gm AS (
  SELECT worldwideGross_total_currency AS c FROM g WHERE worldwideGross_total_currency IS NOT NULL
  GROUP BY c ORDER BY count(*) DESC, c LIMIT 1
),
clean AS (
  SELECT run_id, created_at, id AS imdb_code,
         coalesce(titleText_text, 'Unknown') AS title,
         coalesce(titleType_id, 'Unknown') AS type,
         coalesce(certificate_rating, 'Not Rated') AS certificate_rating,
         last_value(releaseDate_year IGNORE NULLS) OVER w AS release_year,
         last_value(releaseDate_month IGNORE NULLS) OVER w AS release_month,
         last_value(releaseDate_day IGNORE NULLS) OVER w AS release_day,
         coalesce(releaseDate_country_text, 'Unknown') AS country,
         CAST(trunc(coalesce(runtime_seconds / 60, (SELECT fru FROM st))) AS BIGINT) AS runtime,
         coalesce(ratingsSummary_aggregateRating, (SELECT fr FROM st)) AS rating,
         ratingsSummary_voteCount AS votecount,
         coalesce(directors_0_credits_0_name_nameText_text, 'Unknown') AS director,
         coalesce(productionBudget_budget_amount, 0.0) AS productionBudget_amount,
         coalesce(productionBudget_budget_currency, (SELECT c FROM bm)) AS productionBudget_currency,
         coalesce(worldwideGross_total_amount, 0.0) AS worldwideGross_amount,
         coalesce(worldwideGross_total_currency, (SELECT c FROM gm)) AS worldwideGross_currency,
         genre
  FROM g
  WINDOW w AS (ORDER BY genre_pos, src_pos, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
src AS (SELECT DISTINCT imdb_code, title, type, certificate_rating FROM clean)
SELECT t.imdb_code,
       CASE WHEN s.imdb_code IS NOT NULL THEN s.title ELSE t.title END AS title,
       CASE WHEN s.imdb_code IS NOT NULL THEN s.type ELSE t.type END AS type,
       CASE WHEN s.imdb_code IS NOT NULL THEN s.certificate_rating ELSE t.certificate_rating END AS certificate_rating
FROM dim_details t LEFT JOIN src s ON t.imdb_code = s.imdb_code
UNION ALL
SELECT * FROM src s WHERE NOT EXISTS (SELECT 1 FROM dim_details t WHERE t.imdb_code = s.imdb_code)
