-- Top three directors by total votes in whole millions, truncated before ranking.
WITH v AS (
  SELECT d.director, CAST(sum(f.votecount) // 1000000 AS BIGINT) AS total_vote_count
  FROM fact_movie f
  JOIN dim_director d ON f.director_id = d.director_id
  GROUP BY d.director
)
SELECT CAST(row_number() OVER (ORDER BY total_vote_count DESC NULLS LAST, director) AS BIGINT) AS rank,
       director, total_vote_count
FROM v
QUALIFY rank <= 3
