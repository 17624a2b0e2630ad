-- uses: movie_lines
SELECT column_name, null_count, total - null_count AS non_null_count,
       (20000 * (null_count) + (total)) // (2 * (total)) / 100.0 AS null_pct
FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(*) AS total FROM movie_lines
  UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL), count(*) FROM movie_lines
  UNION ALL SELECT 'release_date', count(*) FILTER (WHERE release_date IS NULL), count(*) FROM movie_lines)
