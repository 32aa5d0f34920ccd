-- Titles, genres, mean rating and votes per director.
SELECT d.director,
       count(DISTINCT f.imdb_code) AS titles,
       count(DISTINCT f.genre_id) AS genres,
       avg(f.rating) AS average_rating,
       CAST(sum(f.votecount) AS BIGINT) AS total_votes
FROM fact_movie f
JOIN dim_director d ON f.director_id = d.director_id
GROUP BY d.director
