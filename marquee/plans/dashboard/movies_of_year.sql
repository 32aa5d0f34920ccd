-- Fact and details columns of titles released in 2025.
SELECT f.run_id, f.created_at, f.imdb_code, f.release_year, f.release_month, f.release_day, f.runtime,
       f.rating, f.votecount, f.productionBudget_amount, f.worldwideGross_amount, f.genre_id,
       f.country_id, f.director_id, f.row_id, d.title, d.type, d.certificate_rating
FROM fact_movie f
JOIN dim_details d ON f.imdb_code = d.imdb_code
WHERE f.release_year = 2025
