-- uses: movies_dated
SELECT year, total_revenue, lag(total_revenue) OVER (ORDER BY year) AS prev_year_revenue,
       total_revenue - lag(total_revenue) OVER (ORDER BY year) AS yoy_change
FROM (SELECT year, sum(revenue) AS total_revenue FROM movies_dated GROUP BY year) ORDER BY year
