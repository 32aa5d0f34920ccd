-- Top five titles by mean rating in every genre.
WITH m AS (
  SELECT g.genre, d.title, avg(f.rating) AS avg_rating
  FROM fact_movie f
  JOIN dim_genre g ON f.genre_id = g.genre_id
  JOIN dim_details d ON f.imdb_code = d.imdb_code
  GROUP BY g.genre, d.title
)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY round(avg_rating, 9) DESC NULLS LAST, title) AS BIGINT) AS rank,
       title, avg_rating
FROM m
QUALIFY rank <= 5
