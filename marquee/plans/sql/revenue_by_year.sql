-- uses: movies_dated
SELECT year, sum(revenue) AS total_revenue FROM movies_dated GROUP BY year ORDER BY year
