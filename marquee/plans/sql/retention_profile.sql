-- uses: clean_movies
SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_removed, (20000 * (a.n) + (b.n)) // (2 * (b.n)) / 100.0 AS pct_kept
FROM (SELECT count(*) AS n FROM movies_raw) b, (SELECT count(*) AS n FROM clean_movies) a
