-- Distinct short and long titles per genre.
SELECT g.genre,
       count(DISTINCT CASE WHEN f.runtime <= 100 THEN f.imdb_code END) AS short_titles,
       count(DISTINCT CASE WHEN f.runtime > 100 THEN f.imdb_code END) AS long_titles
FROM fact_movie f
JOIN dim_genre g ON f.genre_id = g.genre_id
GROUP BY g.genre
