-- Lookup rows whose id is not the MD5 of their text.
SELECT 'genre' AS dimension, genre AS value, genre_id AS stored_id, md5(genre) AS expected_id
FROM dim_genre WHERE genre_id IS DISTINCT FROM md5(genre)
UNION ALL
SELECT 'country', country, country_id, md5(country) FROM dim_country WHERE country_id IS DISTINCT FROM md5(country)
UNION ALL
SELECT 'director', director, director_id, md5(director) FROM dim_director WHERE director_id IS DISTINCT FROM md5(director)
