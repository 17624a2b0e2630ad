-- uses: deduplicated_movies
SELECT * FROM (
  SELECT source_file, line_no, TRY_CAST(id AS BIGINT) AS id, title, release_date, budget, revenue
  FROM deduplicated_movies
  WHERE regexp_full_match(id, '[0-9]+') AND title IS NOT NULL)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) = 1
