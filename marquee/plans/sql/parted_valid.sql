-- uses: parted_lines
SELECT * FROM (
  SELECT part, source_file, line_no, TRY_CAST(id AS BIGINT) AS id, title, release_date, budget, revenue
  FROM (
    SELECT * FROM (
      SELECT * FROM parted_lines
      QUALIFY row_number() OVER (PARTITION BY part, id ORDER BY source_file, line_no) = 1)
    QUALIFY row_number() OVER (PARTITION BY part, title ORDER BY source_file, line_no) = 1)
  WHERE regexp_full_match(id, '[0-9]+') AND title IS NOT NULL)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY part, id ORDER BY source_file, line_no) = 1
