-- Top ten titles by mean rating in the default genre list.
WITH m AS (
  SELECT d.title, avg(f.rating) AS avg_rating
  FROM fact_movie f
  JOIN dim_genre g ON f.genre_id = g.genre_id
  JOIN dim_details d ON f.imdb_code = d.imdb_code
  WHERE g.genre IN ('Adventure', 'Action', 'Sport', 'Drama', 'History', 'Biography', 'Family', 'Crime')
  GROUP BY d.title
)
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 9) DESC NULLS LAST, title) AS BIGINT) AS rank,
       title, avg_rating
FROM m
QUALIFY rank <= 10
