-- Genre texts that differ from another only by case or surrounding spaces.
WITH s AS (SELECT DISTINCT ON (run_id, src_pos) * FROM staged_titles),
slots AS (SELECT unnest([genres_genres_0_text, genres_genres_1_text, genres_genres_2_text, genres_genres_3_text, genres_genres_4_text, genres_genres_5_text, genres_genres_6_text, genres_genres_7_text]) AS genre FROM s),
sc AS (SELECT genre, count(*) AS staged_count FROM slots WHERE genre IS NOT NULL GROUP BY genre),
d AS (SELECT DISTINCT genre FROM dim_genre),
texts AS (
  SELECT coalesce(sc.genre, d.genre) AS genre, coalesce(sc.staged_count, 0) AS staged_count,
         d.genre IS NOT NULL AS in_dim
  FROM sc FULL JOIN d ON sc.genre = d.genre
),
n AS (SELECT *, lower(trim(genre)) AS normalized FROM texts)
SELECT genre, normalized, CAST(staged_count AS BIGINT) AS staged_count, in_dim
FROM n
WHERE normalized IN (SELECT normalized FROM n GROUP BY normalized HAVING count(*) > 1)
