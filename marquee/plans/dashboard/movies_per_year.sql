-- Distinct titles per release year among rows whose director resolves.
SELECT f.release_year, count(DISTINCT f.imdb_code) AS total_movie
FROM fact_movie f
JOIN dim_director d ON f.director_id = d.director_id
GROUP BY f.release_year
ORDER BY f.release_year NULLS FIRST
