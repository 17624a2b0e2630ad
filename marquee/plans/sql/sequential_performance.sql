-- uses: movies_dated
SELECT id AS movie_id, title, full_date, revenue,
       lead(revenue) OVER (ORDER BY full_date, id) AS next_movie_revenue,
       revenue - lead(revenue) OVER (ORDER BY full_date, id) AS revenue_difference
FROM movies_dated
