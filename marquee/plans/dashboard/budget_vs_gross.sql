-- Mean gross and budget per genre in millions, two decimals.
SELECT g.genre,
       round(avg(f.worldwideGross_amount) / 1000000, 2) AS average_worldwideGross_million,
       round(avg(f.productionBudget_amount) / 1000000, 2) AS average_productionBudget_million
FROM fact_movie f
JOIN dim_genre g ON f.genre_id = g.genre_id
GROUP BY g.genre
