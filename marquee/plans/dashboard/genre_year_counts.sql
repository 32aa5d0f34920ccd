-- Distinct titles per genre and release year.
SELECT g.genre, f.release_year, count(DISTINCT f.imdb_code) AS titles
FROM fact_movie f
JOIN dim_genre g ON f.genre_id = g.genre_id
GROUP BY g.genre, f.release_year
