-- uses: movies_dated
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       year, quarter, month, count(*) AS num_movies, sum(revenue) AS total_revenue
FROM movies_dated GROUP BY ROLLUP (year, quarter, month)
ORDER BY level, year, quarter, month
