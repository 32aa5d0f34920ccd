-- Top ten titles with a release anniversary in the next fifteen days of this month.
WITH m AS (
  SELECT d.title, avg(f.rating) AS avg_rating
  FROM fact_movie f
  JOIN dim_genre g ON f.genre_id = g.genre_id
  JOIN dim_details d ON f.imdb_code = d.imdb_code
  WHERE f.release_month = month(current_date) AND f.release_day BETWEEN day(current_date) AND day(current_date) + 15
  GROUP BY d.title
)
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 9) DESC NULLS LAST, title) AS BIGINT) AS rank,
       title, avg_rating
FROM m
QUALIFY rank <= 10
