-- Top three directors by total votes.
WITH v AS (
  SELECT d.director, CAST(sum(f.votecount) AS BIGINT) AS total_votes
  FROM fact_movie f
  JOIN dim_director d ON f.director_id = d.director_id
  GROUP BY d.director
)
SELECT CAST(row_number() OVER (ORDER BY total_votes DESC NULLS LAST, director) AS BIGINT) AS rank,
       director, total_votes
FROM v
QUALIFY rank <= 3
