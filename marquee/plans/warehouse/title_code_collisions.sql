-- Title texts carried by two or more codes, one row per code.
SELECT DISTINCT d.title, d.imdb_code, c.codes
FROM dim_details d
JOIN (SELECT title, count(DISTINCT imdb_code) AS codes FROM dim_details GROUP BY title) c ON c.title = d.title
WHERE c.codes > 1
