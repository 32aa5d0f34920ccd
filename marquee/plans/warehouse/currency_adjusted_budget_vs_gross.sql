-- Mean gross and budget per genre in US dollars, from each title's newest run.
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
bm AS (
  SELECT run_id, productionBudget_budget_currency AS c FROM g WHERE productionBudget_budget_currency IS NOT NULL
  GROUP BY run_id, c QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, c) = 1
),
gm AS (
  SELECT run_id, worldwideGross_total_currency AS c FROM g WHERE worldwideGross_total_currency IS NOT NULL
  GROUP BY run_id, c QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, c) = 1
),
c AS (
  SELECT g.genre, g.created_at,
         coalesce(worldwideGross_total_amount, 0) AS gross, coalesce(worldwideGross_total_currency, gm.c) AS gross_currency,
         coalesce(productionBudget_budget_amount, 0) AS budget, coalesce(productionBudget_budget_currency, bm.c) AS budget_currency
  FROM g LEFT JOIN bm ON g.run_id = bm.run_id LEFT JOIN gm ON g.run_id = gm.run_id
  QUALIFY (g.created_at, g.run_id) = max((g.created_at, g.run_id)) OVER (PARTITION BY g.id)
),
r AS (
  SELECT m.created_at, e.currency, arg_max(e.usd_per_unit, e.published_at) AS rate
  FROM (SELECT DISTINCT created_at FROM c) m JOIN exchange_rates e ON e.published_at <= m.created_at
  GROUP BY m.created_at, e.currency
)
SELECT genre,
       round(avg(CASE WHEN gross = 0 OR gross_currency = 'USD' THEN gross ELSE gross * x.rate END) / 1000000, 2)
         AS average_worldwideGross_million_usd,
       round(avg(CASE WHEN budget = 0 OR budget_currency = 'USD' THEN budget ELSE budget * y.rate END) / 1000000, 2)
         AS average_productionBudget_million_usd
FROM c LEFT JOIN r x ON x.created_at = c.created_at AND x.currency = gross_currency
       LEFT JOIN r y ON y.created_at = c.created_at AND y.currency = budget_currency
GROUP BY genre
