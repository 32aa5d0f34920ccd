-- Per title, the newest known value of each field.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at, run_id, src_pos) AS nth,
         list_filter([genres_genres_0_text, genres_genres_1_text, genres_genres_2_text, genres_genres_3_text,
                      genres_genres_4_text, genres_genres_5_text, genres_genres_6_text], lambda g: g IS NOT NULL) AS texts
  FROM staged_titles
)
SELECT id AS imdb_code,
       arg_max(titleText_text, nth) AS title,
       arg_max(titleType_id, nth) AS type,
       arg_max(certificate_rating, nth) AS certificate_rating,
       arg_max(releaseDate_year, nth) AS release_year,
       arg_max_null(releaseDate_month, nth) FILTER (releaseDate_year IS NOT NULL) AS release_month,
       arg_max_null(releaseDate_day, nth) FILTER (releaseDate_year IS NOT NULL) AS release_day,
       arg_max(releaseDate_country_text, nth) AS country,
       arg_max(runtime_seconds, nth) AS runtime_seconds,
       arg_max(ratingsSummary_aggregateRating, nth) AS rating,
       arg_max(ratingsSummary_voteCount, nth) AS votecount,
       arg_max(directors_0_credits_0_name_nameText_text, nth) AS director,
       arg_max(list_filter(texts, lambda g, i: list_position(texts, g) = i), nth) FILTER (len(texts) > 0) AS genres,
       arg_max(productionBudget_budget_amount, nth) AS productionBudget_amount,
       arg_max_null(productionBudget_budget_currency, nth) FILTER (productionBudget_budget_amount IS NOT NULL) AS productionBudget_currency,
       arg_max(worldwideGross_total_amount, nth) AS worldwideGross_amount,
       arg_max_null(worldwideGross_total_currency, nth) FILTER (worldwideGross_total_amount IS NOT NULL) AS worldwideGross_currency,
       max(created_at) AS last_seen
FROM s GROUP BY id
