-- Codes with several details rows and their competing titles.
SELECT imdb_code, count(*) AS versions, list_sort(list(DISTINCT title)) AS titles
FROM dim_details
GROUP BY imdb_code
HAVING count(*) > 1
