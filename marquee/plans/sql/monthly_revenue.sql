-- uses: movies_dated
SELECT year, month, sum(revenue) AS total_revenue FROM movies_dated GROUP BY year, month
