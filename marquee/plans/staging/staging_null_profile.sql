-- Missing values per run and staging column.
WITH s AS (SELECT DISTINCT ON (run_id, src_pos) * FROM staged_titles)
SELECT run_id, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'titleText_text' AS column_name, count(*) FILTER (WHERE titleText_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'titleType_id' AS column_name, count(*) FILTER (WHERE titleType_id IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'titleType_text' AS column_name, count(*) FILTER (WHERE titleType_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'certificate_rating' AS column_name, count(*) FILTER (WHERE certificate_rating IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'releaseDate_year' AS column_name, count(*) FILTER (WHERE releaseDate_year IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'releaseDate_month' AS column_name, count(*) FILTER (WHERE releaseDate_month IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'releaseDate_day' AS column_name, count(*) FILTER (WHERE releaseDate_day IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'releaseDate_country_id' AS column_name, count(*) FILTER (WHERE releaseDate_country_id IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'releaseDate_country_text' AS column_name, count(*) FILTER (WHERE releaseDate_country_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'runtime_seconds' AS column_name, count(*) FILTER (WHERE runtime_seconds IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'ratingsSummary_aggregateRating' AS column_name, count(*) FILTER (WHERE ratingsSummary_aggregateRating IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'ratingsSummary_voteCount' AS column_name, count(*) FILTER (WHERE ratingsSummary_voteCount IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_0_text' AS column_name, count(*) FILTER (WHERE genres_genres_0_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_1_text' AS column_name, count(*) FILTER (WHERE genres_genres_1_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_2_text' AS column_name, count(*) FILTER (WHERE genres_genres_2_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_3_text' AS column_name, count(*) FILTER (WHERE genres_genres_3_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_4_text' AS column_name, count(*) FILTER (WHERE genres_genres_4_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_5_text' AS column_name, count(*) FILTER (WHERE genres_genres_5_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_6_text' AS column_name, count(*) FILTER (WHERE genres_genres_6_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'genres_genres_7_text' AS column_name, count(*) FILTER (WHERE genres_genres_7_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'directors_0_credits_0_name_id' AS column_name, count(*) FILTER (WHERE directors_0_credits_0_name_id IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'directors_0_credits_0_name_nameText_text' AS column_name, count(*) FILTER (WHERE directors_0_credits_0_name_nameText_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'directors_0_credits_1_name_nameText_text' AS column_name, count(*) FILTER (WHERE directors_0_credits_1_name_nameText_text IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'productionBudget_budget_amount' AS column_name, count(*) FILTER (WHERE productionBudget_budget_amount IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'productionBudget_budget_currency' AS column_name, count(*) FILTER (WHERE productionBudget_budget_currency IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'worldwideGross_total_amount' AS column_name, count(*) FILTER (WHERE worldwideGross_total_amount IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
UNION ALL
SELECT run_id, 'worldwideGross_total_currency' AS column_name, count(*) FILTER (WHERE worldwideGross_total_currency IS NULL) AS null_count, count(*) AS row_count FROM s GROUP BY run_id
