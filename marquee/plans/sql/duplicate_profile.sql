SELECT sum(n) AS total_rows, sum(n - 1) AS duplicate_rows
FROM (SELECT count(*) AS n FROM movies_raw GROUP BY id, title, release_date, budget, revenue)
