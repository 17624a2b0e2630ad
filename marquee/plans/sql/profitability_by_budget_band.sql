-- uses: fact_movies
SELECT band_start, count(*) AS num_movies, sum(budget) AS total_budget, sum(revenue) AS total_revenue,
       sum(revenue) - sum(budget) AS total_profit,
       (20000 * (count(*) FILTER (WHERE revenue > budget)) + (count(*))) // (2 * (count(*))) / 100.0 AS success_rate
FROM (SELECT *, CASE WHEN budget >= 100000000 THEN 100000000.0 WHEN budget >= 50000000 THEN 50000000.0
                     WHEN budget >= 10000000 THEN 10000000.0 WHEN budget >= 1000000 THEN 1000000.0
                     WHEN budget >= 0 THEN 0.0 END AS band_start
      FROM fact_movies)
GROUP BY band_start ORDER BY band_start
