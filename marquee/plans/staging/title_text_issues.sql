-- Newest-batch titles with surrounding spaces, empty text or more than 200 characters.
WITH b AS (SELECT * FROM staged_titles WHERE created_at = (SELECT max(created_at) FROM staged_titles)),
k AS (SELECT id, titleText_text AS title FROM b
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_pos DESC, run_id DESC) = 1)
SELECT id AS imdb_code, title, 'surrounding_space' AS issue FROM k WHERE title <> trim(title)
UNION ALL
SELECT id, title, 'empty' FROM k WHERE title = ''
UNION ALL
SELECT id, title, 'too_long' FROM k WHERE length(title) > 200
