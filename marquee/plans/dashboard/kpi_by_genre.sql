-- Headline numbers of every genre text.
SELECT g.genre,
       count(DISTINCT f.imdb_code) AS total_movies,
       avg(f.rating) AS average_rating,
       avg(f.runtime) AS average_runtime,
       CAST(trunc(avg(f.runtime)) AS BIGINT) AS average_runtime_whole,
       CAST(sum(f.votecount) AS BIGINT) AS total_votes
FROM fact_movie f
JOIN dim_genre g ON f.genre_id = g.genre_id
GROUP BY g.genre
