-- Versions of each title's name, type and certificate with validity intervals.
WITH k AS (SELECT * FROM staged_titles QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY src_pos DESC) = 1),
o AS (
  SELECT id, run_id, created_at, titleText_text AS title, titleType_id AS type, certificate_rating,
         row_number() OVER w AS nth,
         lag(titleText_text) OVER w AS p_title, lag(titleType_id) OVER w AS p_type,
         lag(certificate_rating) OVER w AS p_cert
  FROM k
  WINDOW w AS (PARTITION BY id ORDER BY created_at, run_id)
),
v AS (
  SELECT * FROM o
  WHERE nth = 1 OR title IS DISTINCT FROM p_title OR type IS DISTINCT FROM p_type
        OR certificate_rating IS DISTINCT FROM p_cert
)
SELECT id AS imdb_code, run_id AS first_run_id, title, type, certificate_rating, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY id ORDER BY created_at, run_id) AS valid_to
FROM v
