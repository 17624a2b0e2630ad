-- uses: movies_dated
WITH y AS (SELECT year, sum(revenue) AS total_revenue FROM movies_dated GROUP BY year)
SELECT y.year, y.total_revenue, p.total_revenue AS prev_period_revenue,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 THEN NULL
            ELSE 100.0 * (y.total_revenue - p.total_revenue) / p.total_revenue END AS growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 ORDER BY y.year
