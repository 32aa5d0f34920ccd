-- Distinct titles and mean rating per release country.
SELECT c.country, count(DISTINCT f.imdb_code) AS titles, avg(f.rating) AS average_rating
FROM fact_movie f
JOIN dim_country c ON f.country_id = c.country_id
GROUP BY c.country
