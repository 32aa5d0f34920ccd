-- Top ten titles for each of the seven age bands.
WITH bands(band, genre) AS (
  VALUES (1, 'Animation'),
         (2, 'Animation'), (2, 'Comedy'), (2, 'Fantasy'), (2, 'Mystery'),
         (3, 'Animation'), (3, 'Comedy'), (3, 'Fantasy'), (3, 'Mystery'), (3, 'Music'), (3, 'Musical'),
         (3, 'Sci-Fi'), (3, 'Sport'), (3, 'Thriller'), (3, 'Action'), (3, 'Adventure'),
         (4, 'Comedy'), (4, 'Fantasy'), (4, 'Mystery'), (4, 'Music'), (4, 'Musical'), (4, 'Sci-Fi'),
         (4, 'Sport'), (4, 'Thriller'), (4, 'Action'), (4, 'Adventure'), (4, 'Romance'), (4, 'Crime'),
         (4, 'Horror'), (4, 'Drama'),
         (5, 'Adventure'), (5, 'Action'), (5, 'Sport'), (5, 'Drama'), (5, 'History'), (5, 'Biography'),
         (5, 'Family'), (5, 'Crime'),
         (6, 'History'), (6, 'Biography'), (6, 'Family'), (6, 'Drama'), (6, 'War'), (6, 'Comedy'),
         (7, 'War'), (7, 'Biography'), (7, 'Family')
),
m AS (
  SELECT b.band, d.title, avg(f.rating) AS avg_rating
  FROM fact_movie f
  JOIN dim_genre g ON f.genre_id = g.genre_id
  JOIN bands b ON b.genre = g.genre
  JOIN dim_details d ON f.imdb_code = d.imdb_code
  GROUP BY b.band, d.title
)
SELECT CAST(band AS BIGINT) AS band,
       CAST(row_number() OVER (PARTITION BY band ORDER BY round(avg_rating, 9) DESC NULLS LAST, title) AS BIGINT) AS rank,
       title, avg_rating
FROM m
QUALIFY rank <= 10
