-- uses: movie_lines, title_dates
WITH r1 AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) AS rn_id FROM movie_lines),
b1 AS (SELECT * FROM r1 WHERE rn_id = 1),
r2 AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY source_file, line_no) AS rn_t FROM b1),
b2 AS (SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS nid FROM r2 WHERE rn_t = 1),
v1 AS (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY source_file, line_no) AS rn_n
       FROM b2 WHERE nid IS NOT NULL AND title IS NOT NULL),
v AS (SELECT * FROM v1 WHERE rn_n = 1),
d AS (SELECT v.*, COALESCE(v.release_date, t.release_date) AS rd
      FROM v LEFT JOIN title_dates t ON v.release_date IS NULL AND t.title = v.title),
patch AS (SELECT id, budget, revenue FROM money_batches
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, line_no) = 1),
p AS (SELECT d.*, CASE WHEN d.budget = 0 AND m.budget IS NOT NULL THEN m.budget ELSE d.budget END AS nb,
             CASE WHEN d.revenue = 0 AND m.revenue IS NOT NULL THEN m.revenue ELSE d.revenue END AS nr
      FROM d LEFT JOIN patch m ON m.id = d.nid WHERE d.rd IS NOT NULL)
SELECT source_file, line_no, id, title, 'duplicate_id' AS reason FROM r1 WHERE rn_id > 1
UNION ALL SELECT source_file, line_no, id, title, 'duplicate_title' FROM r2 WHERE rn_t > 1
UNION ALL SELECT source_file, line_no, id, title, 'invalid_id' FROM b2 WHERE nid IS NULL
UNION ALL SELECT source_file, line_no, id, title, 'missing_title' FROM b2 WHERE nid IS NOT NULL AND title IS NULL
UNION ALL SELECT source_file, line_no, id, title, 'duplicate_id' FROM v1 WHERE rn_n > 1
UNION ALL SELECT source_file, line_no, id, title, 'missing_date' FROM d WHERE rd IS NULL
UNION ALL SELECT source_file, line_no, id, title, 'zero_amount' FROM p WHERE nb = 0 OR nr = 0
UNION ALL SELECT source_file, line_no, id, title, 'below_minimum' FROM p
  WHERE nb <> 0 AND nr <> 0 AND (nb < 100000 OR nr < 100000)
