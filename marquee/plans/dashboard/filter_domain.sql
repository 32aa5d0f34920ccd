-- Every genre text and every known release year.
SELECT DISTINCT 'genre' AS field, genre AS value FROM dim_genre
UNION ALL
SELECT DISTINCT 'release_year' AS field, CAST(release_year AS VARCHAR) AS value
FROM fact_movie WHERE release_year IS NOT NULL
