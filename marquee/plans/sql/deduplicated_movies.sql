-- uses: movie_lines
SELECT * FROM (
  SELECT * FROM movie_lines
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) = 1)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY source_file, line_no) = 1
