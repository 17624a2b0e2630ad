-- uses: movies_dated
SELECT year, month_name, sum(revenue) AS total_revenue FROM movies_dated
GROUP BY year, month, month_name ORDER BY year, month
