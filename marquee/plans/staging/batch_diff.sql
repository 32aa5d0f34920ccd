-- Titles added, removed or changed between the newest run and the one before it.
WITH runs AS (SELECT DISTINCT run_id, created_at FROM staged_titles),
r AS (SELECT run_id, row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS age FROM runs),
k AS (
  SELECT s.*, r.age FROM staged_titles s JOIN r ON s.run_id = r.run_id
  WHERE r.age <= 2
  QUALIFY row_number() OVER (PARTITION BY s.run_id, s.id ORDER BY s.src_pos DESC) = 1
),
n AS (SELECT * FROM k WHERE age = 1),
o AS (SELECT * FROM k WHERE age = 2)
SELECT coalesce(n.id, o.id) AS imdb_code,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL JOIN o ON n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL
     OR n.titleText_text IS DISTINCT FROM o.titleText_text
     OR n.titleType_id IS DISTINCT FROM o.titleType_id
     OR n.titleType_text IS DISTINCT FROM o.titleType_text
     OR n.certificate_rating IS DISTINCT FROM o.certificate_rating
     OR n.releaseDate_year IS DISTINCT FROM o.releaseDate_year
     OR n.releaseDate_month IS DISTINCT FROM o.releaseDate_month
     OR n.releaseDate_day IS DISTINCT FROM o.releaseDate_day
     OR n.releaseDate_country_id IS DISTINCT FROM o.releaseDate_country_id
     OR n.releaseDate_country_text IS DISTINCT FROM o.releaseDate_country_text
     OR n.runtime_seconds IS DISTINCT FROM o.runtime_seconds
     OR n.ratingsSummary_aggregateRating IS DISTINCT FROM o.ratingsSummary_aggregateRating
     OR n.ratingsSummary_voteCount IS DISTINCT FROM o.ratingsSummary_voteCount
     OR n.genres_genres_0_text IS DISTINCT FROM o.genres_genres_0_text
     OR n.genres_genres_1_text IS DISTINCT FROM o.genres_genres_1_text
     OR n.genres_genres_2_text IS DISTINCT FROM o.genres_genres_2_text
     OR n.genres_genres_3_text IS DISTINCT FROM o.genres_genres_3_text
     OR n.genres_genres_4_text IS DISTINCT FROM o.genres_genres_4_text
     OR n.genres_genres_5_text IS DISTINCT FROM o.genres_genres_5_text
     OR n.genres_genres_6_text IS DISTINCT FROM o.genres_genres_6_text
     OR n.genres_genres_7_text IS DISTINCT FROM o.genres_genres_7_text
     OR n.directors_0_credits_0_name_id IS DISTINCT FROM o.directors_0_credits_0_name_id
     OR n.directors_0_credits_0_name_nameText_text IS DISTINCT FROM o.directors_0_credits_0_name_nameText_text
     OR n.directors_0_credits_1_name_nameText_text IS DISTINCT FROM o.directors_0_credits_1_name_nameText_text
     OR n.productionBudget_budget_amount IS DISTINCT FROM o.productionBudget_budget_amount
     OR n.productionBudget_budget_currency IS DISTINCT FROM o.productionBudget_budget_currency
     OR n.worldwideGross_total_amount IS DISTINCT FROM o.worldwideGross_total_amount
     OR n.worldwideGross_total_currency IS DISTINCT FROM o.worldwideGross_total_currency
