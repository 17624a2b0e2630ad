-- uses: movie_lines
WITH by_id AS (SELECT * FROM movie_lines
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY source_file, line_no) AS rn,
                  first_value(id) OVER (PARTITION BY title ORDER BY source_file, line_no) AS kept_id_text
           FROM by_id)
SELECT TRY_CAST(id AS BIGINT) AS lost_id, title, kept_id_text FROM ranked
WHERE rn > 1 AND regexp_full_match(id, '[0-9]+') AND title IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NOT NULL
