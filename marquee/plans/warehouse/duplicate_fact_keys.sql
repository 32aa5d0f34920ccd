-- Fact keys held by more than one row.
SELECT imdb_code, country_id, director_id, genre_id, count(*) AS copies
FROM fact_movie
GROUP BY imdb_code, country_id, director_id, genre_id
HAVING count(*) > 1
