-- Fact rows with every dimension text; unresolved rows drop out.
SELECT f.row_id, f.run_id, f.imdb_code, d.title, d.type, d.certificate_rating, g.genre, c.country,
       r.director, f.release_year, f.release_month, f.release_day, f.runtime, f.rating, f.votecount,
       f.productionBudget_amount, f.worldwideGross_amount
FROM fact_movie f
INNER JOIN dim_genre g ON f.genre_id = g.genre_id
INNER JOIN dim_country c ON f.country_id = c.country_id
INNER JOIN dim_director r ON f.director_id = r.director_id
INNER JOIN dim_details d ON f.imdb_code = d.imdb_code
