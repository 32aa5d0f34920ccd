-- Per run: mean rating, median runtime in minutes and modal currencies over genre rows.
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
),
st AS (
  SELECT run_id, max(created_at) AS created_at, avg(ratingsSummary_aggregateRating) AS fill_rating,
         median(runtime_seconds / 60) AS fill_runtime
  FROM g GROUP BY run_id
),
bm AS (
  SELECT run_id, productionBudget_budget_currency AS c FROM g
  WHERE productionBudget_budget_currency IS NOT NULL
  GROUP BY run_id, c
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, c) = 1
),
gm AS (
  SELECT run_id, worldwideGross_total_currency AS c FROM g
  WHERE worldwideGross_total_currency IS NOT NULL
  GROUP BY run_id, c
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, c) = 1
)
SELECT st.run_id, st.created_at, st.fill_rating, st.fill_runtime,
       bm.c AS fill_budget_currency, gm.c AS fill_gross_currency
FROM st LEFT JOIN bm ON st.run_id = bm.run_id LEFT JOIN gm ON st.run_id = gm.run_id
