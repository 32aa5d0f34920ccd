-- Every version of each fact row that the staged runs leave, each run cleaned alone.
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
st AS (
  SELECT run_id, avg(ratingsSummary_aggregateRating) AS fr, median(runtime_seconds / 60) AS fru FROM g GROUP BY run_id
),
bm AS (
  SELECT run_id, productionBudget_budget_currency AS c FROM g WHERE productionBudget_budget_currency IS NOT NULL
  GROUP BY run_id, c QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, c) = 1
),
gm AS (
  SELECT run_id, worldwideGross_total_currency AS c FROM g WHERE worldwideGross_total_currency IS NOT NULL
  GROUP BY run_id, c QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, c) = 1
),
clean AS (
  SELECT g.run_id, g.created_at, g.id AS imdb_code,
         last_value(releaseDate_year IGNORE NULLS) OVER w AS release_year,
         last_value(releaseDate_month IGNORE NULLS) OVER w AS release_month,
         last_value(releaseDate_day IGNORE NULLS) OVER w AS release_day,
         coalesce(releaseDate_country_text, 'Unknown') AS country,
         CAST(trunc(coalesce(runtime_seconds / 60, st.fru)) AS BIGINT) AS runtime,
         coalesce(ratingsSummary_aggregateRating, st.fr) AS rating,
         ratingsSummary_voteCount AS votecount,
         coalesce(directors_0_credits_0_name_nameText_text, 'Unknown') AS director,
         coalesce(productionBudget_budget_amount, 0.0) AS productionBudget_amount,
         coalesce(worldwideGross_total_amount, 0.0) AS worldwideGross_amount,
         genre
  FROM g JOIN st ON g.run_id = st.run_id
  WINDOW w AS (PARTITION BY g.run_id ORDER BY genre_pos, src_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
f AS (SELECT *, md5(genre) AS genre_id, md5(country) AS country_id, md5(director) AS director_id FROM clean),
p AS (
  SELECT *, row(release_year, release_month, release_day, runtime, rating, votecount, productionBudget_amount,
                worldwideGross_amount) AS m,
         lag(m) OVER w AS before, row_number() OVER w AS nth
  FROM f WINDOW w AS (PARTITION BY imdb_code, country_id, director_id, genre_id ORDER BY created_at, run_id)
)
SELECT imdb_code, genre_id, country_id, director_id, run_id AS first_run_id, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY imdb_code, country_id, director_id, genre_id ORDER BY created_at, run_id) AS valid_to,
       release_year, release_month, release_day, runtime, rating, votecount, productionBudget_amount, worldwideGross_amount
FROM p WHERE nth = 1 OR m IS DISTINCT FROM before
