-- Fact references that resolve to no dimension row.
SELECT row_id, 'genre' AS reference, genre_id AS value FROM fact_movie f
WHERE NOT EXISTS (SELECT 1 FROM dim_genre d WHERE d.genre_id = f.genre_id)
UNION ALL
SELECT row_id, 'country', country_id FROM fact_movie f
WHERE NOT EXISTS (SELECT 1 FROM dim_country d WHERE d.country_id = f.country_id)
UNION ALL
SELECT row_id, 'director', director_id FROM fact_movie f
WHERE NOT EXISTS (SELECT 1 FROM dim_director d WHERE d.director_id = f.director_id)
UNION ALL
SELECT row_id, 'details', imdb_code FROM fact_movie f
WHERE NOT EXISTS (SELECT 1 FROM dim_details d WHERE d.imdb_code = f.imdb_code)
