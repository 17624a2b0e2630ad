-- uses: movie_lines
SELECT count(*) FILTER (WHERE budget = 0 OR revenue = 0) AS rows_with_zero,
       count(*) FILTER (WHERE NOT (budget = 0 OR revenue = 0)) AS rows_both_nonzero
FROM movie_lines
